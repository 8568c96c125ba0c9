"""Text quality by logistic regression on hashed word n-grams, trained with FTRL-proximal updates."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import MIX, slots, sums, word_hashes

TOKEN = re.compile(r"\w+|[^\w\s]+|\n")
BITS = 20
CHARS_AT_ONCE = 2_000_000


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table slots of every text's words and word pairs, and where each text's slots start and end.

    Words are runs of letters and digits, or of punctuation; a line end is a word. Words of letters
    are also taken by their case alone, and pairs also by case or as the same word twice, so that
    layout, shouting and stuttering count in any language.
    """
    words = [TOKEN.findall(t) if t else [] for t in texts]
    counts = np.array([len(w) for w in words], dtype=np.int64)
    flat = [w for ws in words for w in ws]
    codes, distinct = pd.factorize(np.array(flat, dtype=object))
    shapes = ["A" if w.isupper() else "Aa" if w[0].isupper() else "a" if w[0].isalpha() else "0" if w[0].isdigit() else w[:3]
              for w in distinct]
    single, shape = word_hashes(list(distinct))[codes], word_hashes(shapes)[codes]
    following = np.append(shape[1:], np.uint64(0))
    following[:-1][codes[1:] == codes[:-1]] = 2
    after = np.append(single[1:], np.uint64(0))
    ends = np.cumsum(counts)
    following[ends[counts > 0] - 1] = after[ends[counts > 0] - 1] = 1
    pairs, phrases = (shape * np.uint64(3)) ^ (following * MIX), (single * np.uint64(5)) ^ (after * MIX)
    grams = np.stack([single, shape + np.uint64(1), pairs, phrases], axis=1).reshape(-1)
    return slots(grams, BITS), 4 * (ends - counts), 4 * ends


class FollowTheLeader:
    """Logistic regression with per-coordinate FTRL-proximal updates; most weights stay exactly zero."""

    def __init__(self, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.5, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n, self.bias = np.zeros(2 ** BITS), np.zeros(2 ** BITS), 0.0

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        pull = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -pull / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, label: float) -> None:
        """One update from a text with n-grams ``at``, weighted to unit length in all."""
        at, counts = np.unique(at, return_counts=True)
        values = counts / max(counts.sum(), 1)
        weights = self.weights(at)
        slope = chance(weights @ values + self.bias) - label
        self.bias -= 0.05 * slope
        step = slope * values
        self.z[at] += step - (np.sqrt(self.n[at] + step ** 2) - np.sqrt(self.n[at])) / self.alpha * weights
        self.n[at] += step ** 2


def chance(odds: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def train(texts: list[str], labels: list[int], passes: int = 4) -> tuple[np.ndarray, float]:
    """Weights and bias after ``passes`` over the labelled texts."""
    model = FollowTheLeader(alpha=20.0, l1=0.001, l2=0.0)
    at, starts, ends = ngrams(texts)
    rng, labels = np.random.default_rng(7), np.array(labels)
    for _ in range(passes if len(labels) else 0):
        for i in rng.permutation(len(labels)):
            model.learn(at[starts[i]:ends[i]], float(labels[i]))
    return model.weights().astype(np.float32), float(model.bias)


def scores(texts: list[str | None], weights: np.ndarray, bias: float) -> np.ndarray:
    """The chance of label 1 for each text: a sparse dot product with the weights."""
    at, starts, ends = ngrams(texts)
    return chance(sums(weights[at], starts, ends) / np.maximum(ends - starts, 1) + bias)


def score_quality(docs: DataFrame, labels: DataFrame, *, id: str = "doc_id", text: str = "text", label: str = "quality",
                  cut: float = 0.3, sample_rows: int = 4_000, sample_chars: int = 20_000) -> DataFrame:
    """Per row of ``docs``: id, score (chance of label 1) and predicted (score of at least ``cut``).

    ``labels`` are (id, label) rows to learn from; at most about ``sample_rows`` labelled texts of at
    most ``sample_chars`` characters are used, copies among them once. Null texts score as empty ones, by the bias alone. Without labels every
    text scores 0.5. Repeated rows score alike; an empty table gives an empty result.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id).isNotNull()).groupBy(F.col(id).alias("id")).agg(
        F.max(label).alias("label"))
    bound = min(2 ** 64 * sample_rows // max(1, known.count()), 2 ** 64 - 1) - 2 ** 63
    chosen = known.where(F.xxhash64("id") <= bound)
    rows = (docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where(F.length("text") <= sample_chars)
            .join(chosen, "id").select("text", "label").dropDuplicates(["text"]).orderBy(F.xxhash64("text")).limit(2 * sample_rows).collect())
    shared = docs.sparkSession.sparkContext.broadcast(train([r.text for r in rows], [r.label for r in rows]))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in batches:
            block = (values.str.len().fillna(0).cumsum() // CHARS_AT_ONCE).astype("int64")
            yield pd.concat([pd.Series(scores(part.tolist(), *shared.value)) for _, part in values.groupby(block)]
                            or [pd.Series(dtype="float64")])

    return (docs.select(F.col(id), score(F.col(text)).alias("score"))
            .withColumn("predicted", (F.col("score") >= cut).cast("int")))
