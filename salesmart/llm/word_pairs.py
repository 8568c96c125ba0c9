"""Byte-pair encoding with an index from every pair of neighbouring symbols to all its positions.

The new words of many texts are laid out as one line of symbols. An index lists, for each merge
that could be applied, every position in that line where its pair stands. Merges are applied in
ascending rank, each at all its positions at once, and only the lists of the pairs that appear or
vanish around a merge are touched. Words are encoded once per worker and remembered, so the
index works on new words alone and no word is ever shuffled.
"""

from __future__ import annotations

import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from salesmart.llm.rows import text_parts
from salesmart.llm.token_counts import UNSETTLED

NORMALIZERS = ["NFC", "Replace", "Lowercase"]
PART_CHARS = 1_000_000
CACHED_CHARS = 4_000_000
WALL = -1  # stands between words; no pair has it


class WordPairCoder:
    """Encodes texts as a word-based BPE tokenizer does, and decodes ids as it does.

    Ids are packed as little-endian unsigned 32-bit integers. Special tokens written out in a text
    become their ids.
    """

    def __init__(self, definition: bytes):
        parts = json.loads(definition)
        model, split = parts["model"], parts["pre_tokenizer"].get("pretokenizers", [{}])[0]
        steps = [n["type"] for n in (parts["normalizer"] or {}).get("normalizers", [])]
        if model["type"] != "BPE" or steps != NORMALIZERS or split.get("behavior") != "Removed" or not split["invert"] \
                or parts["decoder"] or any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"]
                                           for t in parts["added_tokens"]):
            raise ValueError("only lower-casing BPE tokenizers that drop white space are supported")
        self.library = Tokenizer.from_buffer(definition)
        # Python's \s holds control characters that Unicode does not count as white space.
        self.word = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.tokens = [self.library.id_to_token(i) for i in range(self.library.get_vocab_size())]

        ids, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        letters = self.byte_letters()
        self.byte_of = {c: b for b, c in enumerate(letters)}
        self.inner, self.final = [ids[c] for c in letters], [ids[c + suffix] for c in letters]
        self.merges, self.rank = [], {}
        made = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            whole = ids[a + b]
            if whole in made or max(made.get(ids[a], -1), made.get(ids[b], -1)) >= rank:
                raise ValueError("merges must build each token once, after its parts")
            made[whole] = rank
            self.merges.append((ids[a], ids[b], whole))
            self.rank[ids[a], ids[b]] = rank

        self.added = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in parts["added_tokens"]}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.known, self.held = {}, 0

    @staticmethod
    def byte_letters() -> list[str]:
        """The letter that byte-level vocabularies use for each byte."""
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        rest = iter(range(256, 512))
        return [chr(b if b in plain else next(rest)) for b in range(256)]

    def split(self, text: str) -> list[str]:
        """The words of a text without special tokens."""
        if UNSETTLED.search(text) or "Σ" in text:  # libraries disagree on these; the tokenizer's own view counts
            found = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
            return [bytes(map(self.byte_of.__getitem__, w)).decode() for w, _ in found]
        return self.word.findall((text if text.isascii() else unicodedata.normalize("NFC", text)).lower())

    def words(self, text: str) -> list[str]:
        """The words of a text; special tokens follow a space, which no word has."""
        if self.special is None or not self.special.search(text):
            return self.split(text)
        pieces = self.special.split(text)
        return [w for i, piece in enumerate(pieces) for w in ([f" {piece}"] if i % 2 else self.split(piece))]

    def merge(self, words: list[str]) -> list[list[int]]:
        """The ids of each word, all words merged together."""
        line, starts, rank_of = [WALL], [], self.rank.get
        for word in words:
            *inner, final = word.encode()
            starts.append(len(line))
            line += [self.inner[b] for b in inner]
            line += [self.final[final], WALL]
        before, after = list(range(-1, len(line) - 1)), list(range(1, len(line) + 1))
        places = defaultdict(list)
        for i, pair in enumerate(zip(line, line[1:])):
            rank = rank_of(pair)
            if rank is not None:
                places[rank].append(i)
        active = list(places)
        heapify(active)
        while active:
            now = heappop(active)
            left, right, whole = self.merges[now]
            for i in sorted(places.pop(now)):
                j = after[i]
                if line[i] != left or line[j] != right:
                    continue  # an earlier merge took one of the two
                line[i], line[j] = whole, None
                after[i] = k = after[j]
                before[k] = i
                h = before[i]
                for a, rank in ((h, rank_of((line[h], whole))), (i, rank_of((whole, line[k])))):
                    if rank is not None:
                        if rank not in places:
                            heappush(active, rank)
                        places[rank].append(a)
        ends = [*starts[1:], len(line)]
        return [[s for s in line[a:b - 1] if s is not None] for a, b in zip(starts, ends)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        if self.held > CACHED_CHARS or not self.known:
            self.known, self.held = {f" {content}": ids for content, ids in self.added.items()}, 0
        split, known = [self.words(t) if t else [] for t in texts], self.known
        new = list(set().union(*split).difference(known))
        self.held += sum(map(len, new))
        known.update(zip(new, [np.array(ids, "<u4").tobytes() for ids in self.merge(new)]))
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids: their tokens with a space between."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


ENCODED = StructType([StructField("n_tokens", LongType()), StructField("ids", BinaryType()), StructField("decoded", StringType())])


def encode_words(docs: DataFrame, tokenizer_path: str, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: id, n_tokens, ids (packed little-endian 32-bit), decoded (the text from the ids).

    A null or empty text has no tokens. Repeated rows and null ids stay as they are; an empty table
    gives an empty result. Other columns are not read.
    """
    with open(tokenizer_path, "rb") as f:
        definition = f.read()
    WordPairCoder(definition)  # refuses other kinds of tokenizers before any task starts
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf(ENCODED)
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = WordPairCoder(shared.value)
        for texts in text_parts(batches, PART_CHARS):
            ids = coder.encode(texts)
            yield pd.DataFrame({"n_tokens": [len(i) // 4 for i in ids], "ids": ids, "decoded": [coder.decode(i) for i in ids]})

    return docs.select(F.col(id), code(F.col(text)).alias("_coded")).select(id, "_coded.*")
