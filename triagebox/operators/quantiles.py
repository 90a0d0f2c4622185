"""Exact quantiles with linear interpolation.

With the non-null values sorted x0..x(n-1) and h = (n-1)p, the quantile at level p is
x[floor h] + (h - floor h)(x[ceil h] - x[floor h]); it is NULL when there are no values.
Approximate quantiles would flip gate verdicts near a threshold, so these are exact.

Two exact methods, chosen by a size check:

* value histogram: the rows are counted per distinct value (combined map-side, so hot
  values cost nothing) and, when there are at most ``HISTOGRAM_LIMIT`` distinct values, the
  histogram is brought back and interpolated. Scores with a few decimals stay far below it.
* narrowing: beyond the limit, two values close to each wanted position are guessed and the rows
  below them are counted exactly. That gives the value or a range some thousand times smaller, in
  which the next guess is made. Nothing is sorted, and one row of numbers comes back each time.
"""

from __future__ import annotations

import bisect
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagebox.operators.ordering import ordered_index

# Most distinct values per column whose histogram may be brought to the Spark driver.
HISTOGRAM_LIMIT = 2_000
# Of a guess: it is off by at most this part of the rows it looks at.
ACCURACY = 10_000


def interpolate(lo_value: float, hi_value: float, h: float) -> float:
    lo = math.floor(h)
    if lo == math.ceil(h) or lo_value == hi_value:
        return lo_value
    return lo_value + (h - lo) * (hi_value - lo_value)


def _positions(n: int, levels) -> dict[float, tuple[float, int, int]]:
    out = {}
    for p in levels:
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"quantile level {p} outside 0..1")
        h = (n - 1) * p
        out[p] = (h, math.floor(h), math.ceil(h))
    return out


def _from_histogram(hist: list[tuple[float, int]], levels) -> dict[float, float | None]:
    hist = sorted(hist)
    ends, total = [], 0
    for _, count in hist:
        total += count
        ends.append(total)  # positions [ends[i-1], ends[i]) hold value i
    if total == 0:
        return {p: None for p in levels}

    def at(pos: int) -> float:
        return hist[bisect.bisect_right(ends, pos)][0]

    return {p: interpolate(at(lo), at(hi), h) for p, (h, lo, hi) in _positions(total, levels).items()}


@dataclass(frozen=True)
class Between:
    """The rows strictly between two values (None: no limit), ``before`` rows lying at or below the lower one."""

    low: float | None
    high: float | None
    before: int
    rows: int

    def holds(self, value: Column) -> Column:
        above = F.lit(True) if self.low is None else value > self.low
        return above & (F.lit(True) if self.high is None else value < self.high)

    def guess(self, position: int) -> list[float]:
        """Levels just below and just above the wanted position; the same row if the rows are few."""
        level, margin = (position - self.before + 0.5) / self.rows, 2 / ACCURACY
        return [max(0.0, level - margin), min(1.0, level + margin)]

    def narrowed(self, position: int, guesses: list[float], counts: list[int]) -> Between | float:
        """The value at ``position``, or a smaller range around it. ``counts`` are the rows below and up to each guess."""
        (a, b), (below_a, to_a, below_b, to_b) = guesses, counts
        if position < below_a:
            return Between(self.low, a, self.before, below_a - self.before)
        if position < to_a:
            return a
        if position < below_b:
            return Between(a, b, to_a, below_b - to_a)
        return b if position < to_b else Between(b, self.high, to_b, self.before + self.rows - to_b)


def _by_narrowing(values: DataFrame, levels) -> dict[float, float | None]:
    n = values.count()
    if n == 0:
        return {p: None for p in levels}
    wanted = _positions(n, levels)
    v, at = F.col("_v"), {}
    ranges = {i: Between(None, None, 0, n) for _, lo, hi in wanted.values() for i in (lo, hi)}
    while ranges:
        guessed = values.agg(*(F.percentile_approx(F.when(r.holds(v), v), r.guess(i), ACCURACY) for i, r in ranges.items())).first()
        counted = values.agg(*(F.count_if(test) for a, b in guessed for test in (v < a, v <= a, v < b, v <= b))).first()
        found = {i: r.narrowed(i, guessed[k], counted[4 * k : 4 * k + 4]) for k, (i, r) in enumerate(ranges.items())}
        ranges = {i: x for i, x in found.items() if isinstance(x, Between)}
        at |= {i: x for i, x in found.items() if i not in ranges}
    return {p: interpolate(at[lo], at[hi], h) for p, (h, lo, hi) in wanted.items()}


def value_histogram(df: DataFrame, columns) -> DataFrame:
    """(c, v, n): rows per distinct non-missing value of each column, combined map-side."""
    columns = list(columns)
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v")) for c in columns])).alias("_x")
    ).select("_x.c", "_x.v").where(F.col("v").isNotNull() & ~F.isnan("v"))
    return long.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))


def quantiles_from_histogram(
    histogram: DataFrame, levels_by_column: dict[str, list[float]], values: DataFrame | None = None
) -> dict[str, dict[float, float | None]]:
    """Exact quantiles from a (c, v, n) histogram whose rows may repeat a value (their
    counts add up). A column with more than ``HISTOGRAM_LIMIT`` distinct values falls back to
    narrowing over ``values`` (the raw rows), which must then be given."""
    columns = [c for c, levels in levels_by_column.items() if levels]
    out = {c: {} for c in levels_by_column}
    if not columns:
        return out
    merged = histogram.where(F.col("c").isin(columns)).groupBy("c", "v").agg(F.sum("n").alias("n"))
    rows = merged.limit(len(columns) * HISTOGRAM_LIMIT + 1).collect()
    per_column: dict[str, list[tuple[float, int]]] = {c: [] for c in columns}
    for r in rows:
        per_column[r["c"]].append((r["v"], r["n"]))
    for c in columns:
        levels = [float(p) for p in levels_by_column[c]]
        if len(rows) <= len(columns) * HISTOGRAM_LIMIT and len(per_column[c]) <= HISTOGRAM_LIMIT:
            out[c] = _from_histogram(per_column[c], levels)
        else:
            if values is None:
                raise ValueError(f"column {c} has too many distinct values for its histogram; pass the raw values")
            raw = values.select(F.col(c).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
            out[c] = _by_narrowing(raw, levels)
    return out


def exact_quantiles_by_column(df: DataFrame, levels_by_column: dict[str, list[float]]) -> dict[str, dict[float, float | None]]:
    """Exact quantiles of several numeric columns, each at its own levels, in one pass
    when every column's histogram fits under ``HISTOGRAM_LIMIT``."""
    columns = [c for c, levels in levels_by_column.items() if levels]
    if not columns:
        return {c: {} for c in levels_by_column}
    return quantiles_from_histogram(value_histogram(df, columns), levels_by_column, df)


def exact_quantiles(df: DataFrame, value: str | Column, levels) -> dict[float, float | None]:
    """Exact quantiles of one numeric column at each level."""
    if not isinstance(value, str):
        df = df.select(value.alias("_q"))
        value = "_q"
    return exact_quantiles_by_column(df, {value: [float(p) for p in levels]})[value]


def grouped_median(df: DataFrame, groups: list[str], value: str, unique: list[str]) -> DataFrame:
    """``groups``, n and median: the exact median of the non-NULL values of each group.

    All rows are positioned by one distributed sort, so a group of any size spreads over tasks; only
    the middle one or two rows of each group are then read. ``unique`` columns tell tied rows apart.
    """
    rows = df.where(F.col(value).isNotNull()).select(*groups, *unique, F.col(value).alias("_v"))
    placed = ordered_index(rows, [F.col(c) for c in (*groups, "_v", *unique)], "_pos")
    sizes = placed.groupBy(*groups).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("n"))
    sizes = sizes.withColumns({f"_g{i}": F.col(c) for i, c in enumerate(groups)}).drop(*groups)
    same = [placed[c].eqNullSafe(sizes[f"_g{i}"]) for i, c in enumerate(groups)]
    twice = 2 * (F.col("_pos") - F.col("_first")) - (F.col("n") - 1)
    return placed.join(sizes, same).where(F.abs(twice) <= 1).groupBy(*groups).agg(F.first("n").alias("n"), F.avg("_v").alias("median"))
