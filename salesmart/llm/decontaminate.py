"""Finds passages of test items in a corpus with one full-text index per shard of documents.

Each shard of a megabyte or two is indexed by words (suffix order, wavelet ranks), and every phrase
of ten item words is searched backwards in it, so the work per phrase does not depend on the
length of the texts. The occurrences are located, mapped to documents and merged to word ranges.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.fm_index import FMIndex
from salesmart.llm.rows import ROW, let, unwrap, wrap

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WORD_IN_TEXT = r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"
SHARD_CHARS = 1_500_000
BLOCK_CHARS = 16_000_000
FOUND = "n_words long, hits array<struct<start:int,end:int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """Words of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return WORD.findall(text.encode("utf-8", "surrogatepass").lower()) if text else []


class Phrases:
    """All runs of ``window`` words of the items, and shorter items whole, by length."""

    def __init__(self, ids: list, texts: list, window: int):
        words = [words_of(t) for t in texts]
        self.ids = [None if i is None or i != i else str(i) for i in ids]
        coded = pa.array([w for ws in words for w in ws], pa.binary()).dictionary_encode()
        self.vocabulary = coded.dictionary
        codes, at, rows = coded.indices.to_numpy(), 0, {}
        for item, ws in enumerate(words):
            if ws:
                runs = np.lib.stride_tricks.sliding_window_view(codes[at:at + len(ws)], min(window, len(ws)))
                rows.setdefault(runs.shape[1], []).append((runs, np.full(len(runs), item)))
            at += len(ws)
        self.by_length = {n: (np.concatenate([r for r, _ in parts]), np.concatenate([i for _, i in parts]))
                          for n, parts in rows.items()}

    def scan(self, texts: list[str | None]) -> list[tuple]:
        """(n_words, hit word ranges, item ids) of each text, from an index over all of them."""
        words = [words_of(t) for t in texts]
        counts = np.array([len(ws) for ws in words], dtype=np.int64)
        coded = pa.array([w for ws in words for w in ws], pa.large_binary()).dictionary_encode()
        n, total = len(texts), int(counts.sum())
        starts = np.cumsum(counts + 1) - counts - 1
        owner = np.repeat(np.arange(n), counts)
        # Every text ends with a separator of its own: no phrase runs over it, and suffixes differ early.
        symbols = np.empty(total + n, dtype=np.int64)
        symbols[starts + counts] = np.arange(n)
        symbols[np.arange(total) + owner] = coded.indices.to_numpy() + n
        vocabulary = pc.index_in(self.vocabulary.cast(pa.large_binary()), coded.dictionary)
        known = pc.fill_null(vocabulary, -1).to_numpy().astype(np.int64)
        known[known >= 0] += n
        index, found = None, []
        for length, (runs, items) in self.by_length.items():
            runs = known[runs]
            possible = (runs >= 0).all(axis=1)
            if not possible.any():
                continue
            index = index or FMIndex(symbols, n + len(coded.dictionary))
            low, high = index.search(runs[possible])
            times = np.maximum(high - low, 0)
            slots = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            found.append((index.locate(slots), np.full(len(slots), length), np.repeat(items[possible], times)))
        results = [(int(c), [], []) for c in counts]
        if found:
            position, length, item = (np.concatenate(x) for x in zip(*found))
            change = np.zeros(len(symbols) + 1, dtype=np.int64)
            np.add.at(change, position, 1)
            np.add.at(change, position + length, -1)
            edges = np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0)
            for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)):
                text = int(np.searchsorted(starts, a, "right")) - 1
                results[text][1].append((int(a - starts[text]), int(b - starts[text])))
            texts_hit = np.searchsorted(starts, position, "right") - 1
            for text, i in np.unique(np.stack([texts_hit, item], axis=1), axis=0):
                results[text][2].append(self.ids[i])
        return results


def shards(texts: pd.Series) -> Iterator[list]:
    """Consecutive texts of about SHARD_CHARS characters together; a longer text is alone."""
    shard, size = [], 0
    for text in texts:
        if shard and size + len(text or "") > SHARD_CHARS:
            yield shard
            shard, size = [], 0
        shard.append(text)
        size += len(text or "")
    if shard:
        yield shard


def phrase_finder(phrases: list, window: int, spark) -> Column:
    """A function of a text column that gives FOUND for one block of items."""
    shared = spark.sparkContext.broadcast((*map(list, zip(*phrases)), window))

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        wanted = Phrases(*shared.value)
        for texts in batches:
            rows = []
            for shard in shards(texts):
                codes, distinct = pd.factorize(np.array(shard, dtype=object), use_na_sentinel=False)
                results = wanted.scan([t if isinstance(t, str) else None for t in distinct])
                rows += [results[c] for c in codes]
            yield pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return find


def leaks(text: Column, benchmark: DataFrame, *, item_id: str, item_text: str, window: int) -> Column:
    """Struct of n_words, hits (word ranges, possibly overlapping) and items found in ``text``.

    The items are searched in blocks of bounded size, one index pass over the corpus for each, so
    what is broadcast stays small for any benchmark.
    """
    items = benchmark.select(F.col(item_id).alias("i"), F.col(item_text).alias("t")).where("t is not null")
    blocks = 1 + int(items.agg(F.sum(F.length("t"))).first()[0] or 0) // BLOCK_CHARS
    parts = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == block).distinct().collect()
        parts.append(phrase_finder([tuple(r) for r in rows] or [(None, "")], window, benchmark.sparkSession)(text))
    if blocks == 1:
        return parts[0]
    return F.struct(parts[0]["n_words"].alias("n_words"),
                    F.array_sort(F.concat(*[p["hits"] for p in parts])).alias("hits"),
                    F.concat(*[p["items"] for p in parts]).alias("items"))


def hit_words(hits: Column) -> Column:
    """Number of words in sorted ranges that may overlap."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto"))
    return F.aggregate(hits, start, lambda s, h: F.struct(
        (s["words"] + F.greatest(h["end"] - F.greatest(h["start"], s["upto"]), F.lit(0))).alias("words"),
        F.greatest(s["upto"], h["end"]).alias("upto")), lambda s: s["words"].cast("long"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """Per row of ``docs``: id, n_words, n_hit, n_items, items_sha256, contaminated, items.

    A word is hit if it lies in an occurrence of ``window`` consecutive words of an item; an item of
    fewer words counts whole. ``items`` are the ids found, sorted as strings; items_sha256 hashes
    them joined by commas. Null texts have no words. Items without words are never found; items
    without an id mark words but are not listed. Empty tables give zero counts or no rows.
    """
    found = docs.select(F.col(id), leaks(F.col(text), benchmark, item_id=item_id, item_text=item_text,
                                         window=window).alias("found"))
    items = F.array_sort(F.array_distinct(F.array_compact("found.items")))
    return (found.select(F.col(id), F.col("found.n_words").alias("n_words"), hit_words(F.col("found.hits")).alias("n_hit"),
                         items.alias("items"))
            .select(id, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"), "items"))


def _cut(text: Column, hits: Column) -> Column:
    """``text`` without the word ranges ``hits`` and what stands between their words."""

    def rest(parts: Column) -> Column:
        def keep(gap: Column, i: Column) -> Column:
            inside = F.exists(hits, lambda h: (h["start"] < i) & (i < h["end"]))
            gone = F.exists(hits, lambda h: (h["start"] <= i) & (i < h["end"]))
            word = F.coalesce(F.get(parts["words"], i), F.lit(""))
            return F.concat(F.when(inside, "").otherwise(gap), F.when(gone, "").otherwise(word))

        return F.array_join(F.transform(parts["gaps"], keep), "")

    return let(F.struct(F.split(text, WORD_IN_TEXT, -1).alias("gaps"),
                        F.regexp_extract_all(text, F.lit(WORD_IN_TEXT), F.lit(0)).alias("words")), rest)


def remove_leaks(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", window: int = 10) -> DataFrame:
    """``docs`` with item passages cut out of ``text``; rows left without a word by a cut are dropped.

    Rows without such passages, null texts included, stay as they are.
    """
    found = leaks(F.col(f"{ROW}.{text}"), benchmark, item_id=item_id, item_text=item_text, window=window)
    rows = wrap(docs).select(ROW, found["hits"].alias("_hits"))
    hit = F.size("_hits") > 0
    rest = rows.select(ROW, hit.alias("_hit"), F.when(hit, _cut(F.col(f"{ROW}.{text}"), F.col("_hits"))).alias("_rest"))
    changed = rest.where(~F.col("_hit") | F.col("_rest").rlike(r"[0-9A-Za-z\x{80}-\x{10ffff}]"))
    return unwrap(changed.withColumn(ROW, F.when(F.col("_hit"), F.col(ROW).withField(text, F.col("_rest")))
                                     .otherwise(F.col(ROW))))
