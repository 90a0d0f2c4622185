"""Audits of a score table: ranges, missing values and monotonicity in row order.

A scorer that merely reproduces the input order would give a monotonic score column; a
healthy one does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCORES = ("C", "S", "V")
RANGE_LINES = 1_000_000


def score_stats(df: DataFrame, order_cols: list[str], scores=SCORES) -> DataFrame:
    """Per score: rows, nulls, min, max and ``monotonic`` along ascending ``order_cols``.

    Monotonic means never decreasing or never increasing (ties allowed); any NULL makes it
    false, and an empty table gives true. The first order column is a line number. Each range of
    ``RANGE_LINES`` lines is checked by a task of its own; the ranges' first and last values, one row
    each, are then compared in turn.
    """
    scores = list(scores)
    order = F.struct(*order_cols)
    narrow = df.select(*[F.col(s).cast("double").alias(s) for s in scores], *order_cols)
    narrow = narrow.withColumn("_range", F.floor(F.col(order_cols[0]) / RANGE_LINES))
    inside = Window.partitionBy("_range").orderBy(*order_cols)
    rows = narrow.withColumns({f"_before_{s}": F.lag(s).over(inside) for s in scores})
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for s in scores:
        value, before = F.col(s), F.col(f"_before_{s}")
        aggs += [
            F.count_if(value.isNull()).alias(f"_nulls_{s}"),
            F.min(value).alias(f"_min_{s}"),
            F.max(value).alias(f"_max_{s}"),
            F.bool_and(value >= before).alias(f"_up_{s}"),
            F.bool_and(value <= before).alias(f"_down_{s}"),
            F.min_by(value, order).alias(f"_first_{s}"),
            F.max_by(value, order).alias(f"_last_{s}"),
        ]
    ranges = rows.groupBy("_range").agg(*aggs)
    between = Window.orderBy("_range")
    ranges = ranges.withColumns({f"_before_{s}": F.lag(f"_last_{s}").over(between) for s in scores})
    totals = [F.coalesce(F.sum("_rows"), F.lit(0)).alias("_rows")]
    for s in scores:
        first, before = F.col(f"_first_{s}"), F.col(f"_before_{s}")
        rising = F.coalesce(F.col(f"_up_{s}"), F.lit(True)) & F.coalesce(first >= before, F.lit(True))
        falling = F.coalesce(F.col(f"_down_{s}"), F.lit(True)) & F.coalesce(first <= before, F.lit(True))
        totals += [
            F.coalesce(F.sum(f"_nulls_{s}"), F.lit(0)).alias(f"_nulls_{s}"),
            F.min(f"_min_{s}").alias(f"_min_{s}"),
            F.max(f"_max_{s}").alias(f"_max_{s}"),
            (F.coalesce(F.bool_and(rising), F.lit(True)) | F.coalesce(F.bool_and(falling), F.lit(True))).alias(f"_one_way_{s}"),
        ]
    report = [
        F.struct(
            F.lit(s).alias("score"),
            F.col("_rows").alias("rows"),
            F.col(f"_nulls_{s}").alias("nulls"),
            F.col(f"_min_{s}").alias("min_value"),
            F.col(f"_max_{s}").alias("max_value"),
            ((F.col(f"_nulls_{s}") == 0) & F.col(f"_one_way_{s}")).alias("monotonic"),
        )
        for s in scores
    ]
    return ranges.agg(*totals).select(F.explode(F.array(*report)).alias("_r")).select("_r.*")


def score_ranges(df: DataFrame, scores=SCORES) -> DataFrame:
    """Per score, min and max over non-NULL values (NULL when none); nothing is enforced."""
    return df.agg(*[x for s in scores for x in (F.min(s).alias(f"_min_{s}"), F.max(s).alias(f"_max_{s}"))]).select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("score"), F.col(f"_min_{s}").alias("min_value"), F.col(f"_max_{s}").alias("max_value"))
                    for s in scores
                ]
            )
        ).alias("_r")
    ).select("_r.*")
