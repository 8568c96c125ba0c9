"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import materialize

ROW = "_row"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column used inside a higher-order function's lambda may be inlined there by the optimizer
    and computed again for every element; binding it to a lambda variable prevents that.
    """
    return F.transform(F.array(value), lambda v: body(v))[0]


def wrap(df: DataFrame, **columns: Column) -> DataFrame:
    """All of ``df``'s columns in one struct, plus ``columns``; no name in ``df`` can clash with them."""
    return df.select(F.struct("*").alias(ROW), *[c.alias(n) for n, c in columns.items()])


def unwrap(df: DataFrame) -> DataFrame:
    """The columns that ``wrap`` put away, in their order."""
    return df.select(f"{ROW}.*")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read back."""
    return materialize(df)


def text_parts(batches: Iterator[pd.Series], chars: int) -> Iterator[list[str | None]]:
    """The texts of all batches in order, in lists that end once they hold ``chars`` characters.

    A function that answers each list at once holds the results of few texts, however many rows
    Spark sends in a batch. No list spans two batches; an empty batch gives one empty list.
    """
    for texts in batches:
        part, held = [], 0
        for text in texts:
            part.append(text)
            held += len(text or "")
            if held >= chars:
                yield part
                part, held = [], 0
        if part or not len(texts):
            yield part
