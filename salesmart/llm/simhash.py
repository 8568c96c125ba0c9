"""Near-duplicate grouping by SimHash fingerprints and an inverted index of their bytes.

Two 64-bit fingerprints that differ in at most four bits agree in at least four of their eight
bytes. Postings are therefore keyed by the values of three byte positions, for the smallest family
of position triples that no set of four agreeing positions can miss. Within a posting list, pairs
are tallied by the bytes they share, those reaching the guaranteed four are kept, and their bits
are compared. Only distinct fingerprints are indexed, so exact copies cost nothing here.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import components
from salesmart.llm.rows import ROW, stored, unwrap, wrap

MAX_DISTANCE = 4
SHARED_BYTES = 8 - MAX_DISTANCE
BLOCK = 1_000
SEED = 42


def position_triples() -> list[tuple[int, ...]]:
    """20 triples of byte positions; every four positions hold at least one of them whole.

    The positions form three groups in a ring; a triple is taken if it lies in one group, or has
    two positions in a group and one in the next.
    """
    group = [0, 0, 0, 1, 1, 1, 2, 2]

    def taken(triple: tuple[int, ...]) -> bool:
        counts = [sum(group[p] == g for p in triple) for g in range(3)]
        return 3 in counts or any(counts[g] == 2 and counts[(g + 1) % 3] == 1 for g in range(3))

    return [t for t in combinations(range(8), 3) if taken(t)]


def fingerprint(text: str | None, shingle: int) -> int:
    """The text's SimHash as an unsigned number; 0 for a null text or one without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    last = max(1, len(words) - shingle + 1)
    width = min(shingle, len(words))
    ones, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for at in range(0, last, 65_536):
        to = min(at + 65_536, last)
        hashes = [digest(joined[a:b - 1], SEED) for a, b in zip(starts[at:to], starts[at + width:to + width])]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """``fingerprint`` of a text column, as a signed long with the same bits."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return of(text)


def near(left: np.ndarray, right: np.ndarray, distance: int) -> np.ndarray:
    """For each pair of fingerprints, whether they share enough bytes and differ in few enough bits."""
    different = left[:, None] ^ right[None, :]
    tally = np.bitwise_count((different.view(np.uint8) == 0).view(np.uint64))
    close = tally >= SHARED_BYTES
    close[close] = np.bitwise_count(different[close]) <= distance
    return close


def spanning_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links (first member, member) that connect what near pairs within ``values`` connect."""
    unseen, links = np.ones(len(values), dtype=bool), []
    for first in range(len(values)):
        if not unseen[first]:
            continue
        unseen[first] = False
        frontier = np.array([first])
        while len(frontier) and unseen.any():
            rest = np.flatnonzero(unseen)
            reached = np.zeros(len(rest), dtype=bool)
            for at in range(0, len(frontier), 256):
                reached |= near(values[frontier[at:at + 256]], values[rest], distance).any(axis=0)
            frontier = rest[reached]
            unseen[frontier] = False
            links += [(int(values[first]), int(v)) for v in values[frontier]]
    return links


def _link_blocks(distance: int):
    """A mapInPandas function over rows sorted by group; one group never exceeds two blocks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links_of(rows: pd.DataFrame) -> pd.DataFrame:
            values = rows["fingerprint"].to_numpy().view(np.uint64)
            keys = rows[["key", "i", "j"]].to_numpy()
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            found = [link for group in np.split(values, edges) if len(group) > 1
                     for link in spanning_links(group, distance)]
            pairs = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

        held = None
        for rows in batches:
            rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
            last = (rows[["key", "i", "j"]] == rows[["key", "i", "j"]].iloc[-1]).all(axis=1)
            held = rows[last]
            if not last.all():
                yield links_of(rows[~last])
        if held is not None:
            yield links_of(held)

    return run


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join the same groups as all near pairs would.

    Posting lists longer than a block are cut into blocks, and each pair of blocks is compared in a
    task of its own, so no list is gathered in one place and no group's pairs are all written out.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be 0 to {MAX_DISTANCE}")

    def part(p: int) -> Column:
        return F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(F.lit(255))

    keys = [F.shiftleft(part(a), 16) + F.shiftleft(part(b), 8) + part(c) + F.lit(n << 24)
            for n, (a, b, c) in enumerate(position_triples())]
    postings = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    lists = postings.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    paired = (postings.join(lists, "key").withColumn("blocks", blocks).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fingerprint"))
    return (paired.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
            .mapInPandas(_link_blocks(distance), "a long, b long"))


def _classes(prints: DataFrame, distance: int) -> DataFrame:
    """(fingerprint, low, root) of ``prints`` (id, fingerprint): its smallest id, and one fingerprint for its whole group."""
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("low"))
    roots = components(near_links(distinct.select("fingerprint"), distance))
    return (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .withColumn("root", F.coalesce("root", "fingerprint")))


def group_near_copies(docs: DataFrame, *, id: str = "doc_id", text: str = "text", shingle: int = 4,
                      distance: int = MAX_DISTANCE) -> DataFrame:
    """Per row of ``docs``: id, fingerprint (16 hexadecimal digits), component_id.

    Rows whose fingerprints differ in at most ``distance`` bits are linked; ``component_id`` is the
    smallest id that links reach, the row's own included. Null texts and texts without words have
    fingerprint zero and are linked like others. A group whose ids are all null has a null
    component_id. Repeated rows stay; an empty table gives an empty result.
    """
    prints = stored(docs.select(F.col(id).alias("id"), fingerprints(F.col(text), shingle).alias("fingerprint")))
    classes = _classes(prints, distance)
    lowest = classes.groupBy("root").agg(F.min("low").alias("component_id"))
    ids = classes.join(lowest, "root").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(ids, "fingerprint").select(F.col("id").alias(id), digits.alias("fingerprint"), "component_id")


def keep_one_copy(docs: DataFrame, *, id: str = "doc_id", text: str = "text", shingle: int = 4,
                  distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row for each group of near copies: the one with the smallest id.

    Texts alone decide what is a copy, so different texts that share an id, or have none, all stay.
    A row without an id is taken only from a group without any; of repeated rows, one stays.
    """
    rows = wrap(docs, _id=F.col(id), _text=F.xxhash64(F.col(text)))
    row = F.struct(F.col(id).isNull().alias("no_id"), F.col(id).alias("id"), F.xxhash64(F.col(text)).alias("text"))
    prints = stored(docs.select(row.alias("id"), fingerprints(F.col(text), shingle).alias("fingerprint")))
    first = _classes(prints, distance).groupBy("root").agg(F.min("low").alias("low")).select("low.*")
    kept = rows.join(first, F.col("_id").eqNullSafe(first["id"]) & (F.col("_text") == first["text"]), "left_semi")
    return unwrap(kept.groupBy("_id", "_text").agg(F.first(ROW).alias(ROW)))
