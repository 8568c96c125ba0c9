"""Exact and approximate quantiles that never gather a whole column in one place.

``percentile`` keeps every distinct value of its group in one buffer, which
does not scale. Exact quantiles here are found by bracketing: a
``percentile_approx`` sketch proposes a narrow value range around each target
rank, exact counts over the data confirm that the target lies inside it, and
only the distinct values inside the confirmed range (a bounded set) are read
to pick the order statistics. Ranges that fail to confirm, or hold too many
distinct values, are narrowed again with a sketch over the range alone.
All columns asked for in one call share the same few jobs.
Linear interpolation at position p x (n - 1) follows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketch accuracy: rank error at most n / accuracy.
APPROX_ACCURACY = 10_000
# Most distinct values read from one confirmed range.
MAX_CANDIDATES = 100_000


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float], accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row: ``n`` (exact non-null count) and ``q0..qk`` from a quantile sketch.

    Rank error is at most ``n / accuracy``.
    """
    base = df.select(F.col(column).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    agg = base.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", list(probs), accuracy).alias("_qs"))
    return agg.select("n", *[F.col("_qs")[i].alias(f"q{i}") for i in range(len(probs))])


def target_ranks(n: int, probs: Sequence[float]) -> list[tuple[int, int, float]]:
    """Per probability: the 0-based ranks around position p x (n - 1), and the way between them."""
    out = []
    for p in probs:
        h = p * (n - 1)
        lo = math.floor(h)
        hi = min(lo + 1, n - 1)
        out.append((lo, hi, h - lo))
    return out


def interpolate(a: float, b: float, t: float) -> float:
    """Linear interpolation written as NumPy does, for identical rounding."""
    diff = b - a
    return b - diff * (1 - t) if t >= 0.5 else a + diff * t


def _in_range(v: Column, lo, hi) -> Column:
    cond = v.isNotNull()
    if lo is not None:
        cond = cond & (v >= F.lit(lo))
    if hi is not None:
        cond = cond & (v <= F.lit(hi))
    return cond


def exact_quantiles_many(
    df: DataFrame, wanted: Mapping[str, Sequence[float]], extra: Sequence[Column] = ()
) -> tuple[dict[str, tuple[int, list[float | None]]], dict]:
    """Exact quantiles of several columns at once, plus optional extra aggregates.

    Returns ``{column: (n, [quantile per prob])}`` and the extra aggregates'
    values by alias. ``df`` should be materialised: it is scanned a few times
    (a count, one sketch, one confirming count and one read of the bounded
    candidate values, shared by all columns). Values are compared as
    doubles; nulls are ignored.
    """
    cols = list(wanted)
    v = {c: F.col(c).cast("double") for c in cols}
    row = df.agg(*[F.count(v[c]).alias(f"n_{i}") for i, c in enumerate(cols)], *extra).first()
    extras = {k: val for k, val in row.asDict().items() if not k.startswith("n_")}
    out: dict[str, tuple[int, list[float | None]]] = {}
    ranks: dict[int, list[tuple[int, int, float]]] = {}
    problems = []  # (column index, rank, lo, hi)
    sketches = []
    for i, c in enumerate(cols):
        n = row[f"n_{i}"]
        if n == 0:
            out[c] = (0, [None for _ in wanted[c]])
            continue
        ranks[i] = target_ranks(n, wanted[c])
        targets = sorted({k for lo, hi, _ in ranks[i] for k in (lo, hi)})
        if n <= MAX_CANDIDATES:
            problems += [(i, k, None, None) for k in targets]
            continue
        slack = 2 * n / APPROX_ACCURACY + 1
        ps = []
        for k in targets:
            ps += [max(0.0, (k - slack) / n), min(1.0, (k + 1 + slack) / n)]
        sketches.append((i, targets, ps))
    if sketches:
        qrow = df.agg(
            *[F.percentile_approx(v[cols[i]], ps, APPROX_ACCURACY).alias(f"s_{i}") for i, _, ps in sketches]
        ).first()
        for i, targets, ps in sketches:
            qs = qrow[f"s_{i}"]
            for j, k in enumerate(targets):
                lo = qs[2 * j] if ps[2 * j] > 0 else None
                hi = qs[2 * j + 1] if ps[2 * j + 1] < 1 else None
                problems.append((i, k, lo, hi))
    sizes = {i: row[f"n_{i}"] for i in range(len(cols))}
    stats = _solve(df, cols, v, problems, sizes)
    for i, c in enumerate(cols):
        if c not in out:
            out[c] = (row[f"n_{i}"], [interpolate(stats[(i, lo)], stats[(i, hi)], t) for lo, hi, t in ranks[i]])
    return out, extras


def _solve(df: DataFrame, cols, v, problems, sizes) -> dict[tuple[int, int], float]:
    result: dict[tuple[int, int], float] = {}
    while problems:
        ranges = sorted({(i, lo, hi) for i, _, lo, hi in problems}, key=repr)
        # Whole-column ranges are known; the others are counted in one job (rows below and inside).
        info = {(i, lo, hi): (0, sizes[i]) for i, lo, hi in ranges if lo is None and hi is None}
        bounded = [rng for rng in ranges if rng not in info]
        if bounded:
            checks = []
            for r, (i, lo, hi) in enumerate(bounded):
                vv = v[cols[i]]
                below = F.count_if(vv < F.lit(lo)) if lo is not None else F.lit(0).cast("long")
                checks += [below.alias(f"b{r}"), F.count_if(_in_range(vv, lo, hi)).alias(f"m{r}")]
            counts = df.agg(*checks).first()
            info.update({rng: (counts[f"b{r}"], counts[f"m{r}"]) for r, rng in enumerate(bounded)})
        readable, retry, crowded = [], [], []
        for i, k, lo, hi in problems:
            b, m = info[(i, lo, hi)]
            if not (b <= k < b + m):
                retry.append((i, k, lo if b <= k else None, hi if k < b + m else None))
            elif lo is not None and lo == hi:
                # Every value in a one-value range equals it (a heavily repeated value).
                result[(i, k)] = float(lo)
            elif m > MAX_CANDIDATES:
                crowded.append((i, k, lo, hi))
            else:
                readable.append((i, k, lo, hi))
        # Many rows may still be few distinct values; only truly wide ranges are narrowed.
        for rng in sorted({(i, lo, hi) for i, _, lo, hi in crowded}, key=repr):
            i, lo, hi = rng
            vv = v[cols[i]]
            distinct = df.where(_in_range(vv, lo, hi)).select(vv).distinct().limit(MAX_CANDIDATES + 1).count()
            target = readable if distinct <= MAX_CANDIDATES else retry
            target += [p for p in crowded if (p[0], p[2], p[3]) == rng]
        chosen = sorted({(i, lo, hi) for i, _, lo, hi in readable}, key=repr)
        if chosen:
            # One job: the (bounded) values of every confirmed range, with their multiplicities.
            parts = []
            for r, (i, lo, hi) in enumerate(chosen):
                vv = v[cols[i]]
                parts.append(
                    df.where(_in_range(vv, lo, hi)).groupBy(vv.alias("_v")).agg(F.count(F.lit(1)).alias("c"))
                    .select(F.lit(r).alias("r"), "_v", "c")
                )
            union = parts[0]
            for p in parts[1:]:
                union = union.unionByName(p)
            values: dict[int, list] = {r: [] for r in range(len(chosen))}
            for rec in union.collect():
                values[rec["r"]].append((rec["_v"], rec["c"]))
            index = {rng: r for r, rng in enumerate(chosen)}
            for i, k, lo, hi in readable:
                seen = info[(i, lo, hi)][0]
                for val, c in sorted(values[index[(i, lo, hi)]]):
                    seen += c
                    if seen > k:
                        result[(i, k)] = float(val)
                        break
        narrowed = _narrow(df, cols, v, retry, info)
        if narrowed == problems:
            raise RuntimeError("could not isolate the requested order statistics")
        problems = narrowed
    return result


def _narrow(df: DataFrame, cols, v, retry, info):
    """Re-sketch inside each failing or crowded range to propose a tighter bracket."""
    out = []
    for i, k, lo, hi in retry:
        vv = v[cols[i]]
        if (i, lo, hi) in info:
            below, m = info[(i, lo, hi)]
        else:
            row = df.agg(
                (F.count_if(vv < F.lit(lo)) if lo is not None else F.lit(0)).alias("b"),
                F.count_if(_in_range(vv, lo, hi)).alias("m"),
            ).first()
            below, m = row["b"], row["m"]
        if m == 0:
            out.append((i, k, None, None))
            continue
        slack = 2 * m / APPROX_ACCURACY + 1
        ps = [max(0.0, (k - below - slack) / m), min(1.0, (k - below + 1 + slack) / m)]
        qs = df.where(_in_range(vv, lo, hi)).agg(F.percentile_approx(vv, ps, APPROX_ACCURACY)).first()[0]
        out.append((i, k, qs[0] if ps[0] > 0 else lo, qs[1] if ps[1] < 1 else hi))
    return out


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> tuple[int, list[float | None]]:
    """``n`` and the linearly interpolated quantiles of the non-null values of ``column``.

    Quantile p sits at position p x (n - 1) of the ascending values, as in
    pandas and NumPy's default; all quantiles are null when n is 0.
    """
    res, _ = exact_quantiles_many(df, {column: probs})
    return res[column]
