"""Inner joins in which one key may hold any share of the rows.

A join sends all rows of a key to one task. Keys with more rows than a task should take are found
first, by a sketch and an exact count. Their rows are then joined in a grid: the left rows are dealt
over its lines and the right rows over its columns, and every cell is a task's worth of work. All
other keys are joined as usual, in the same join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagebox.session import checkpoint_root

# Rows of one key that a single task takes without being split.
KEY_ROWS = 1_000_000
# Share of all rows from which the sketch is sure to report a key: at most 10,000 keys are that frequent.
FREQUENT_SHARE = 1e-4


def frequent_keys(keys: dict[str, DataFrame]) -> DataFrame | None:
    """key and one column of row counts per input, for keys with more than ``KEY_ROWS`` rows; None if there are none.

    ``keys`` holds one-column tables. A missing key counts as a key. The result has at most
    1 / ``FREQUENT_SHARE`` rows, so it can be sent to every task.
    """
    tagged = reduce(DataFrame.unionByName, (df.toDF("key").withColumn("source", F.lit(name)) for name, df in keys.items()))
    if tagged.count() <= KEY_ROWS:
        return None
    likely = tagged.freqItems(["key"], FREQUENT_SHARE).select(F.explode("key_freqItems").alias("_likely"))
    counted = tagged.join(F.broadcast(likely), F.col("key").eqNullSafe(F.col("_likely")), "left_semi").groupBy("key")
    counted = counted.agg(*(F.count_if(F.col("source") == name).alias(name) for name in keys))
    checkpoint_root(tagged.sparkSession)
    found = counted.where(sum(F.col(name) for name in keys) > KEY_ROWS).checkpoint()
    return None if found.isEmpty() else found


def parts_of(rows: Column) -> Column:
    return F.greatest(F.lit(1), F.ceil(F.coalesce(rows, F.lit(0)) / KEY_ROWS)).cast("long")


def dealt(df: DataFrame, key: str, row_id: list[str], frequent: DataFrame, own: Column, other: Column, names: tuple[str, str]) -> DataFrame:
    """``df`` with its place in the grid: each row in one of its ``own`` parts, copied to every ``other`` part."""
    parts = frequent.select(F.col("key").alias("_frequent"), parts_of(own).alias("_own"), parts_of(other).alias("_other"))
    found = df.join(F.broadcast(parts), F.col(key).eqNullSafe(F.col("_frequent")), "left_outer")
    part = F.pmod(F.xxhash64(*row_id), F.coalesce("_own", F.lit(1))).alias(names[0])
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_other", F.lit(1)) - 1)).alias(names[1])
    return found.select(*df.columns, part, copies)


def join_in_grid(
    left: DataFrame, right: DataFrame, keys: tuple[str, str], row_ids: tuple[list[str], list[str]], frequent: DataFrame | None, rows: tuple[Column, Column]
) -> DataFrame:
    """Inner join on one key column of each side; a missing key matches a missing key.

    ``rows`` says how many rows a key of ``frequent`` has on each side, and ``row_ids`` names columns that
    tell the rows of a side apart. Without ``frequent`` keys this is a plain join.
    """
    same = F.col(keys[0]).eqNullSafe(F.col(keys[1]))
    if frequent is None:
        return left.join(right, same, "inner")
    a = dealt(left, keys[0], row_ids[0], frequent, *rows, ("_line", "_column"))
    b = dealt(right, keys[1], row_ids[1], frequent, *reversed(rows), ("_right_column", "_right_line"))
    cell = (F.col("_line") == F.col("_right_line")) & (F.col("_column") == F.col("_right_column"))
    return a.join(b, same & cell, "inner").select(*left.columns, *right.columns)
