"""Small pieces the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagebox.session import checkpoint_root

# A word: anything between ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that retried tasks and
    later stages read the same rows."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def id_remainder(doc_id: str, divisor: int) -> Column:
    """CRC-32 of the id's text modulo ``divisor``; a missing id counts as the empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % divisor


def text_digest(text: str = "text") -> Column:
    """SHA-256 of a text; a missing one counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def chosen_rows(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """``docs`` without the rows ``decided`` drops; of rows that repeat an id and its text, one stays.

    ``decided`` has doc_id, text_sha256, kept and count for each different pair of id and text.
    Rows go by both, as ids may be missing or stand for several texts.
    """
    key = ["doc_id", "text_sha256"]
    changed = saved(decided.where("NOT kept OR count > 1").select(*key, "kept"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_digest().alias("text_sha256")).alias("r")
    same = F.expr("r.doc_id <=> c.doc_id AND r.text_sha256 = c.text_sha256")
    left = rows.join(changed.alias("c"), same, "left_anti")
    repeated = changed.where("kept")
    if not repeated.isEmpty():
        left = left.union(rows.join(repeated.alias("c"), same, "left_semi").dropDuplicates(key))
    return left.select("row.*")


def with_running_total(rows: DataFrame, group: str, value: Column, order: list[str], splits: int = 256) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows of the same ``group`` that come earlier
    in a fixed pseudo-random order of the ``order`` columns.

    A group is dealt over ``splits`` parts by hash. Each part is summed by a task of its own and
    starts where the parts before it end, so a group that holds a third of all rows still spreads.
    ``group`` must not be null.
    """
    mixed = F.xxhash64(*order)
    rows = rows.withColumns({"_value": value, "_part": F.pmod(mixed, F.lit(splits)), "_mixed": F.xxhash64(F.lit(1), *order)})
    earlier = Window.partitionBy(group, "_part").orderBy("_mixed", *order).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("_inside", F.coalesce(F.sum("_value").over(earlier), F.lit(0)))
    parts = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(group, "_part")
        .agg(F.sum("_value").alias("_sum"))
        .select(group, "_part", F.coalesce(F.sum("_sum").over(parts), F.lit(0)).alias("_start"))
    )
    return (
        inside.join(starts, [group, "_part"])
        .withColumn("before", (F.col("_start") + F.col("_inside")).cast("long"))
        .drop("_value", "_part", "_mixed", "_inside", "_start")
    )
