"""Word-based byte-pair encoding against the tokenizer's own library. The texts are made up for the test."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesmart.llm.word_pairs import WordPairCoder, encode_words

PARTS = ["a", "b", "the", "ing", "é", "é", "İ", "Σ", "ΑΣ", "ς", "ß", "ﬁ", " ", "\n", "\x1c", "\x85", "\xa0", "1", "²", "½", "'s", "'T", "漢",
         "한", "क़", "😀", "!!", "_", "‍", "aaaaaaaa", "<|endoftext|>", "<|STARTOFTEXT|>", "<|startoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_texts_equal_the_library(spark, tokenizer_path):
    rng, library = random.Random(4), Tokenizer.from_file(tokenizer_path)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(30))) for _ in range(3_000)]
    texts += [None, "", " ", "x" * 200_000, "word " * 50_000, "ab" * 100_000, "a b", "a b"]
    rows = spark.createDataFrame([(i if i % 7 else None, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_tokens int, ids string")
    want = Counter()
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[i if i % 7 else None, len(ids), np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)] += 1
    got = encode_words(rows, tokenizer_path)
    assert Counter((r[0], r[1], bytes(r[2]), r[3]) for r in got.collect()) == want
    assert encode_words(rows.where("false"), tokenizer_path).count() == 0


def test_other_tokenizers_are_refused(tokenizer_path):
    with open(os.path.join(os.path.dirname(tokenizer_path), "byte_bpe_50k.json"), "rb") as f, pytest.raises(ValueError):
        WordPairCoder(f.read())
