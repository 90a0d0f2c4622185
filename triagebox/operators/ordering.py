"""Global order without a single-partition sort.

Ranks, file-order previews, quantiles and monotonicity audits all need each row's position
in a total order. ``Window.orderBy`` without a partition moves the whole table into one
task, so instead:

1. ``orderBy`` range-partitions the rows on the order keys (Spark samples the keys to pick
   balanced ranges) and sorts each range;
2. ``monotonically_increasing_id`` then encodes (partition, position within partition);
3. the result is checkpointed to the shared checkpoint folder, so the positions are fixed
   even if tasks are retried or partitions coalesced later;
4. the row count of every partition -- one small row per partition, a proven bound -- gives
   each partition's offset, and position = offset + position within partition.

The order keys must form a total order (end them with a unique column) so positions do not
depend on how the input was split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagebox.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def ordered_index(df: DataFrame, order: list[Column], index_col: str = "_pos") -> DataFrame:
    """Add ``index_col``: the 0-based position of each row in ``order`` (distributed)."""
    checkpoint_root(df.sparkSession)
    marked = (
        df.orderBy(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = marked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single-task window here is bounded by the partition count.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        marked.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(index_col, (F.col("_offset") + local).cast("bigint"))
        .drop("_mid", "_part", "_offset")
    )


def scan_partitions(df: DataFrame) -> int | None:
    """Partitions a plain scan (no shuffle in its plan) is read as: file splits only, no job.

    None when the session has no RDD view (Spark Connect). Never call it on a plan with a
    shuffle: under adaptive execution that would run the shuffle to count its partitions.
    """
    try:
        return df.rdd.getNumPartitions()
    except Exception:
        return None


def top_rows(df: DataFrame, order: list[Column], n: int, position_col: str, partitions: int | None = None) -> DataFrame:
    """The ``n`` first rows in ``order`` with their 1-based position (all rows if fewer).

    * A two-level tree: tasks are grouped by input partition;
      ``row_number() <= n`` per group lets every task keep its first n rows before the
      shuffle, each group then keeps n, and the final merge sees groups x n rows -- about
      sqrt(partitions) x n at each level instead of partitions x n in one task.
    * n above the window group limit: a distributed sort (``ordered_index``).

    ``partitions`` is how many partitions ``df`` is read as (see ``scan_partitions``); when
    unknown the input is treated as large. The order must be total, so the rows chosen never
    depend on how the input is split.
    """
    n = int(n)
    if n <= 0:
        return df.limit(0).withColumn(position_col, F.lit(None).cast("bigint"))
    window_limit = int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if n <= window_limit:
        groups = max(1, math.isqrt(partitions or 1_000_000))
        tagged = df.withColumn("_grp", F.spark_partition_id() % F.lit(groups))
        per_group = tagged.withColumn("_grank", F.row_number().over(Window.partitionBy("_grp").orderBy(*order)))
        head = per_group.where(F.col("_grank") <= n).drop("_grp", "_grank").orderBy(*order).limit(n)
    else:
        indexed = ordered_index(df, order, "_top_pos")
        return indexed.where(F.col("_top_pos") < n).withColumn(position_col, F.col("_top_pos") + 1).drop("_top_pos")
    # At most n rows remain, so numbering them in one task is bounded by n.
    return head.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
