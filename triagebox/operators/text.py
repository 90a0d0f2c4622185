"""Issue text construction and the minimum-length filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagebox.functions.text import normalize_text, text_length

DEFAULT_MIN_LEN = 30


def with_text(export: DataFrame) -> DataFrame:
    """Add ``text`` (normalised summary; ``description`` is never used) and ``text_len``.

    ``text`` comes out of a one-row generator rather than a projection. A length filter on a
    projected alias is pushed below the projection with the expression inlined, so the
    normalisation -- the costliest per-row work of the pipeline -- would run once in the
    filter and again in the projection; a filter cannot pass a generator that produces the
    column it reads, so this way it runs once per row.
    """
    text = F.inline(F.array(F.struct(normalize_text(F.col("summary")).alias("text"))))
    return export.select("*", text).withColumn("text_len", text_length(F.col("text")))


def long_enough(min_len: int = DEFAULT_MIN_LEN) -> Column:
    """Whether a row's ``text_len`` would reach ``min_len``, mostly without building its text.

    The beginning of the summary decides if it is long enough by itself, as more text never makes the result
    shorter. Only otherwise is the whole summary read.
    """
    beginning = F.substring("summary", 1, max(200, 4 * int(min_len)))
    return (text_length(normalize_text(beginning)) >= int(min_len)) | (text_length(normalize_text(F.col("summary"))) >= int(min_len))


def keep_min_length(processed: DataFrame, min_len: int = DEFAULT_MIN_LEN) -> DataFrame:
    """The kept rows: ``text_len >= min_len``. Repeated lines and keys are all kept."""
    return processed.where(F.col("text_len") >= F.lit(int(min_len)))


def filter_counts(export: DataFrame, min_len: int = DEFAULT_MIN_LEN) -> DataFrame:
    """Rows before, after and removed by the length filter, in one pass."""
    kept = long_enough(min_len)
    return export.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(kept).alias("rows_after"),
        F.count_if(~kept).alias("removed_short_text"),
    ).withColumn("min_len", F.lit(int(min_len)).cast("bigint"))


def length_histogram(processed: DataFrame, *group_cols: str) -> DataFrame:
    """Row count per distinct ``text_len`` (per group), combined map-side before the shuffle."""
    return processed.groupBy(*group_cols, "text_len").agg(F.count(F.lit(1)).alias("_cnt"))


def length_stats_from_histogram(hist: DataFrame, *group_cols: str, min_len: int | None = None) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of text_len, and with
    ``min_len`` also ``kept``, the rows at least that long -- all in one aggregation.

    Works on the histogram, so every buffer is bounded by the number of distinct lengths.
    The variance is computed exactly in decimal arithmetic before the final division.
    """
    c = F.col("_cnt").cast("decimal(38,0)")
    x = F.col("text_len").cast("decimal(38,0)")
    n = F.sum(c)
    sx = F.sum(c * x)
    sxx = F.sum(c * x * x)
    var = (n * sxx - sx * sx).cast("double") / (n * (n - F.lit(1))).cast("double")
    kept = []
    if min_len is not None:
        long_enough = F.when(F.col("text_len") >= F.lit(int(min_len)), F.col("_cnt")).otherwise(F.lit(0))
        kept = [F.sum(long_enough).cast("bigint").alias("kept")]
    return hist.groupBy(*group_cols).agg(
        *kept,
        n.cast("bigint").alias("count"),
        (sx.cast("double") / n.cast("double")).alias("mean"),
        F.when(n > 1, F.sqrt(var)).alias("std"),
        F.min("text_len").alias("min"),
        F.percentile("text_len", F.lit(0.25), F.col("_cnt")).alias("p25"),
        F.percentile("text_len", F.lit(0.5), F.col("_cnt")).alias("p50"),
        F.percentile("text_len", F.lit(0.75), F.col("_cnt")).alias("p75"),
        F.max("text_len").alias("max"),
    )


def text_document(report: DataFrame) -> DataFrame:
    """The one row of a text report with its length statistics gathered in a field of their own."""
    names = {"len_count": "count", "len_mean": "mean", "len_std": "std", "len_min": "min", "len_p25": "25%", "len_p50": "50%", "len_p75": "75%", "len_max": "max"}
    return report.select(
        "rows_before",
        "rows_after",
        "removed_short_text",
        "min_len",
        F.struct(*(F.col(column).alias(name) for column, name in names.items())).alias("text_len_describe"),
        F.coalesce("shortest5", F.array()).alias("removed_examples_shortest5"),
    )
