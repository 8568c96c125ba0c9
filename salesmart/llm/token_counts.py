"""Token counts of a byte-level BPE tokenizer by map-side lookup of pre-token lengths.

A byte-level BPE tokenizer cuts a text into pre-tokens (words with their leading space, numbers,
punctuation, white space) and encodes each one alone, so a text's token count is the sum of its
pre-tokens' counts. Two tiers answer almost all of them: a broadcast table of the most frequent
pre-tokens, and a bounded cache in each Python worker that the tokenizer fills on a miss. No
pre-token is ever shuffled.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# The tokenizers' own pre-token pattern for byte-level BPE.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Outside these long-settled Unicode blocks, two libraries may disagree on what is a letter, so
# texts with other characters are encoded whole: Latin to Cyrillic, Latin additions and Greek
# extended, punctuation to superscript signs, kana, common Han and Hangul syllables.
UNSETTLED = regex.compile(
    r"[^\u0000-ԯḀ-῿ -⁯₠-₿℀-⏿─-➿ぁ-ゖ"
    r"゠-ヿ一-龥가-힣]")
CACHED_LENGTH = 64
CACHED_ENTRIES = 400_000


class PreTokenCounter:
    """Counts tokens of whole texts exactly as the tokenizer would encode them.

    ``frequent`` maps pre-tokens to their token counts; it only saves time. Special tokens written
    out inside a text count as one token each, the tokenizer's default.
    """

    def __init__(self, definition: bytes, frequent: dict[str, int]):
        parts = json.loads(definition)
        pre, model = parts["pre_tokenizer"], parts["model"]
        if pre["type"] != "ByteLevel" or pre["add_prefix_space"] or not pre.get("use_regex", True) \
                or parts["normalizer"] or model["type"] != "BPE":
            raise ValueError("only byte-level BPE tokenizers without normalisation are supported")
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [t["content"] for t in parts["added_tokens"]]
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.frequent, self.cache = frequent, {}

    def encode_missing(self, missing: list[str]) -> dict[str, int]:
        lengths = map(len, self.tokenizer.encode_batch(missing, add_special_tokens=False))
        return dict(zip(missing, lengths))

    def count(self, text: str) -> int:
        if UNSETTLED.search(text) or (self.added and self.added.search(text)):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        words = PRE_TOKEN.findall(text)
        total, rest = 0, []
        frequent, cache = self.frequent, self.cache
        for word in words:
            n = frequent.get(word) or cache.get(word)
            if n:
                total += n
            else:
                rest.append(word)
        if rest:
            found = self.encode_missing(list(set(rest)))
            total += sum(map(found.__getitem__, rest))
            if len(cache) + len(found) > CACHED_ENTRIES:
                cache.clear()
            cache.update((w, n) for w, n in found.items() if len(w) <= CACHED_LENGTH)
        return total


def frequent_lengths(docs: DataFrame, text: str, definition: bytes, *, entries: int = 50_000,
                     sample_rows: int = 2_000, sample_chars: int = 20_000) -> dict[str, int]:
    """Token counts of the most frequent pre-tokens in a bounded sample of rows.

    The sample takes at most ``sample_rows`` texts of at most ``sample_chars`` characters, and the
    table has at most ``entries`` short pre-tokens, which bounds what is broadcast. It decides only
    which lookups are fast, never a count.
    """
    rows = docs.where(F.length(text) <= sample_chars).select(text).limit(sample_rows).toPandas()
    seen = Counter()
    for value in rows[text]:
        seen.update(w for w in PRE_TOKEN.findall(value) if len(w) <= CACHED_LENGTH)
    words = [w for w, _ in seen.most_common(entries)]
    return PreTokenCounter(definition, {}).encode_missing(words) if words else {}


def token_counter(spark: SparkSession, definition: bytes, frequent: dict[str, int]) -> Column:
    """A function of a text column that gives its token count (null: 0)."""
    shared = spark.sparkContext.broadcast((definition, frequent))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PreTokenCounter(*shared.value)
        for texts in batches:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, *, id: str = "doc_id", text: str = "text",
                 limit: int = 1024) -> DataFrame:
    """Per row of ``docs``: id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens).

    A null or empty text has 0 bytes and 0 tokens. Repeated rows and null ids stay as they are; an
    empty table gives an empty result. Other columns are not read.
    """
    with open(tokenizer_path, "rb") as f:
        definition = f.read()
    spark = docs.sparkSession
    texts = docs.select(F.col(id), F.coalesce(F.col(text), F.lit("")).alias(text))
    count = token_counter(spark, definition, frequent_lengths(texts, text, definition))
    counted = texts.select(F.col(id), F.octet_length(text).cast("long").alias("n_bytes"),
                           count(F.col(text)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
