"""Jobs that build the issue text and report on the minimum-length filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagebox.operators.ordering import top_rows
from triagebox.operators.text import DEFAULT_MIN_LEN, filter_counts, length_histogram, length_stats_from_histogram, text_document
from triagebox.plans.stages import Stages
from triagebox.sources.export import EXPORT_COLUMNS
from triagebox.sources.files import write_report, write_table
from triagebox.sources.runs import records_settings

SHORTEST_FIELDS = ("issue_key", "priority", "issue_type", "status", "text_len", "text")


def normalize_issue_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export row's normalised text and its length in code points."""
    return Stages(spark, tables_dir).processed_all.select("line_no", "issue_key", "text", "text_len")


@records_settings
def build_text(
    spark: SparkSession, tables_dir: str, min_len: int = DEFAULT_MIN_LEN, out_dir: str | None = None
) -> DataFrame:
    """The processed table: export rows with text and text_len, keeping text_len >= min_len."""
    stages = Stages(spark, tables_dir, min_len)
    processed = stages.kept.select("line_no", *EXPORT_COLUMNS, "text", "text_len")
    if out_dir:
        write_table(processed, f"{out_dir}/processed", order_by=["line_no"])
        write_report(text_document(text_report(spark, tables_dir, min_len)), f"{out_dir}/text_report")
    return processed


def text_filter_counts(spark: SparkSession, tables_dir: str, min_len: int = DEFAULT_MIN_LEN) -> DataFrame:
    return filter_counts(Stages(spark, tables_dir).export, min_len)


def describe_text_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of text_len, all rows."""
    hist = length_histogram(Stages(spark, tables_dir).processed_all)
    return length_stats_from_histogram(hist)


def _shortest(stages: Stages, n: int) -> DataFrame:
    order = [F.col("text_len").asc(), F.col("line_no").asc()]
    return top_rows(stages.processed_all, order, n, "pos", stages.export_partitions)


def shortest_texts(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` shortest texts of all export rows, ties by line number."""
    head = _shortest(Stages(spark, tables_dir), n)
    return head.select("pos", "line_no", "issue_key", "priority", "issue_type", "status", "text_len", "text")


def combine_single_rows(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row frames side by side without a join: each frame is
    widened with NULLs, the frames are unioned, and one aggregate keeps the non-NULL value."""
    names = [c for f in frames for c in f.columns]
    types = {c: t for f in frames for c, t in f.dtypes}
    typed = [
        f.select(*[(F.col(c) if c in f.columns else F.lit(None)).cast(types[c]).alias(c) for c in names])
        for f in frames
    ]
    union = typed[0]
    for t in typed[1:]:
        union = union.unionByName(t)
    return union.agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])


@records_settings
def text_report(
    spark: SparkSession, tables_dir: str, min_len: int = DEFAULT_MIN_LEN, out_dir: str | None = None
) -> DataFrame:
    """One row: filter counts, text_len statistics before the filter, and the five shortest
    texts of all rows (not only removed ones), ties by line number."""
    stages = Stages(spark, tables_dir, min_len)
    hist = length_histogram(stages.processed_all)
    stats = length_stats_from_histogram(hist, min_len=min_len).select(
        F.col("kept").alias("rows_after"),
        F.col("count").alias("rows_before"),
        F.col("count").alias("len_count"),
        F.col("mean").alias("len_mean"),
        F.col("std").alias("len_std"),
        F.col("min").alias("len_min"),
        F.col("p25").alias("len_p25"),
        F.col("p50").alias("len_p50"),
        F.col("p75").alias("len_p75"),
        F.col("max").alias("len_max"),
    )
    shortest = _shortest(stages, 5).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("pos", *SHORTEST_FIELDS))),
            lambda s: F.struct(*[s[f].alias(f) for f in SHORTEST_FIELDS]),
        ).alias("shortest5")
    )
    row = combine_single_rows(stats, shortest)
    report = row.select(
        F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
        (F.coalesce("rows_before", F.lit(0)) - F.coalesce("rows_after", F.lit(0))).cast("bigint").alias("removed_short_text"),
        F.lit(int(min_len)).cast("bigint").alias("min_len"),
        F.coalesce("len_count", F.lit(0)).cast("bigint").alias("len_count"),
        "len_mean",
        "len_std",
        "len_min",
        "len_p25",
        "len_p50",
        "len_p75",
        "len_max",
        "shortest5",
    )
    if out_dir:
        write_report(text_document(report), f"{out_dir}/text_report")
    return report


def text_length_by_project(spark: SparkSession, tables_dir: str, min_len: int = DEFAULT_MIN_LEN) -> DataFrame:
    """Per project: rows, rows kept by the filter, mean, median and max text length.

    Lengths are first counted per (project, length), so the hot project's rows are combined
    map-side and each median buffer holds at most one entry per distinct length.
    """
    hist = length_histogram(Stages(spark, tables_dir).processed_all, "project")
    return hist.groupBy("project").agg(
        F.sum("_cnt").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("text_len") >= int(min_len), F.col("_cnt"))), F.lit(0)).cast("bigint").alias("kept"),
        (F.sum(F.col("_cnt") * F.col("text_len")).cast("double") / F.sum("_cnt").cast("double")).alias("mean_len"),
        F.percentile("text_len", F.lit(0.5), F.col("_cnt")).alias("p50_len"),
        F.max("text_len").alias("max_len"),
    )
