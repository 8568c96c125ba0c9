"""The closest vocabulary term of misspelt labels, by edit distance."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from salesmart.operators.joins import is_small


def edit_distance(a: str, b: str) -> int:
    """The fewest insertions, deletions and replacements of single characters that turn ``a`` into ``b``."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        corner, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
    return row[-1]


class TermIndex:
    """Terms in a tree whose branches hold all terms at one distance from the term above.

    By the triangle inequality, a search enters only branches whose distance differs from the
    text's own by no more than the best found so far, so most terms are never compared.
    """

    def __init__(self, terms: Iterable[str]):
        self.top = None
        for term in terms:
            node = self.top = self.top or (term, {})
            while step := edit_distance(term, node[0]):
                node = node[1].setdefault(step, (term, {}))

    def nearest(self, text: str) -> tuple[int | None, str | None]:
        """The smallest distance and its term, the first in code-point order of several; None without terms."""
        best, waiting = None, [(0, self.top)] if self.top else []
        while waiting:
            least, (term, branches) = waiting.pop()
            if best and least > best[0]:
                continue
            own = edit_distance(text, term)
            best = min(best or (own, term), (own, term))
            waiting += sorted(((abs(own - step), node) for step, node in branches.items()), key=lambda w: -w[0])
        return best or (None, None)


NEAREST = StructType([StructField("distance", IntegerType()), StructField("term", StringType())])


def nearest_terms(labels: DataFrame, column: str, terms: DataFrame) -> DataFrame:
    """``labels`` with ``nearest``: the distance and the term of ``terms`` (column term) closest to ``column``.

    The vocabulary is sent to every task, so it must be small; a larger one is refused.
    """
    if not is_small(terms.select("term")):
        raise ValueError("the vocabulary is too large to be sent to every task")
    index = TermIndex(sorted(r["term"] for r in terms.select("term").where("term is not null").distinct().collect()))
    shared = labels.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf(NEAREST)
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.nearest(t) for t in texts], columns=["distance", "term"]).astype({"distance": "Int32"})

    return labels.withColumn("nearest", nearest(F.col(column)))
