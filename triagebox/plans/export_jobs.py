"""Jobs over the raw tracker export: loading, profiling, frequencies and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagebox.functions.numbers import parse_number
from triagebox.functions.priority import priority_ordinal
from triagebox.operators import profile as prof
from triagebox.operators.ordering import top_rows
from triagebox.plans.stages import Stages
from triagebox.session import checkpoint_root
from triagebox.sources.export import EXPORT_COLUMNS
from triagebox.sources.files import write_report, write_table
from triagebox.sources.runs import records_settings

PREVIEW_COLUMNS = ("line_no", "issue_key", "project", "created_ts", "updated_ts", "issue_type", "status", "priority", "summary")


@records_settings
def load_issue_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The export with its fixed schema, missing tokens as NULL, every line kept."""
    export = Stages(spark, tables_dir).export
    if out_dir:
        write_table(export, f"{out_dir}/issues", order_by=["line_no"])
    return export


@records_settings
def preview_export(spark: SparkSession, tables_dir: str, n: int = 50, out_dir: str | None = None) -> DataFrame:
    """The first ``n`` lines in file order, without internal_id and description."""
    stages = Stages(spark, tables_dir)
    preview = top_rows(stages.export, [F.col("line_no")], int(n), "_pos", stages.export_partitions).select(*PREVIEW_COLUMNS)
    if out_dir:
        write_table(preview, f"{out_dir}/preview", order_by=["line_no"], fmt="csv")
    return preview


def null_profile_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and missing count of each of the export's ten text columns."""
    return prof.null_profile(Stages(spark, tables_dir).export, EXPORT_COLUMNS)


def priority_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.value_counts(Stages(spark, tables_dir).export, "priority")


def project_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.value_counts(Stages(spark, tables_dir).export, "project")


def top_issue_types(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return prof.top_values(Stages(spark, tables_dir).export, "issue_type", n)


def top_statuses(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return prof.top_values(Stages(spark, tables_dir).export, "status", n)


def issue_key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.key_uniqueness(Stages(spark, tables_dir).export, "issue_key")


def duplicate_issue_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys on two or more lines, how many distinct versions they have, and where."""
    return prof.duplicate_keys(Stages(spark, tables_dir).export, "issue_key", EXPORT_COLUMNS).select(
        "issue_key", "n_lines", "n_versions", "first_line_no", "last_line_no"
    )


def duplicate_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of lines repeating each other in all ten text columns."""
    return prof.duplicate_rows(Stages(spark, tables_dir).export, EXPORT_COLUMNS)


def priority_ordinals(spark: SparkSession, tables_dir: str) -> DataFrame:
    export = Stages(spark, tables_dir).export
    return export.select("line_no", "priority", priority_ordinal(F.col("priority")).alias("priority_ordinal"))


def created_ts_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    export = Stages(spark, tables_dir).export
    return export.select("line_no", "created_ts", parse_number(F.col("created_ts")).alias("created_num"))


def _measure(df: DataFrame, measure: str, item, n) -> DataFrame:
    return df.select(F.lit(measure).alias("measure"), item.cast("string").alias("item"), n.cast("bigint").alias("n"))


@records_settings
def profile_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Schema report as (measure, item, n) rows: row count, missing per column, priority and
    project frequencies, the ten most frequent issue types and statuses, key uniqueness.

    Counts, missing values and the four frequency tables come from one aggregation with
    grouping sets over narrow columns (a missing flag per text column, never the text
    itself); only the distinct-key count needs a second pass. Both results are small (one
    row per distinct value) and saved once, so the report's branches do not each rescan the
    export.
    """
    export = Stages(spark, tables_dir).export
    checkpoint_root(spark)
    valued = ("priority", "project", "issue_type", "status")
    flags = export.select(*valued, *[F.col(c).isNull().cast("int").alias(f"_m_{c}") for c in EXPORT_COLUMNS])
    grouped = flags.groupingSets([[c] for c in valued] + [[]], *valued).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(f"_m_{c}").alias(f"_m_{c}") for c in EXPORT_COLUMNS],
        *[F.grouping(c).alias(f"_g_{c}") for c in valued],
    ).checkpoint(eager=True)
    whole = grouped.where(sum(F.col(f"_g_{c}") for c in valued) == len(valued))
    # Adding up the one row of the whole table gives zeros for an empty export.
    total = whole.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("_n", *(f"_m_{c}" for c in EXPORT_COLUMNS))])
    missing = total.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"_m_{c}").alias("m")) for c in EXPORT_COLUMNS])).alias("_x")
    )

    def frequencies(column: str) -> DataFrame:
        return grouped.where((F.col(f"_g_{column}") == 0) & F.col(column).isNotNull()).select(
            F.col(column), F.col("_n").alias("n")
        )

    def top10(column: str) -> DataFrame:
        return frequencies(column).orderBy(F.col("n").desc(), F.col(column).asc()).limit(10)

    uniq = prof.key_uniqueness(export, "issue_key").checkpoint(eager=True)
    parts = [
        _measure(total, "rows", F.lit(None), F.col("_n")),
        _measure(missing, "missing", F.col("_x.c"), F.col("_x.m")),
        _measure(frequencies("priority"), "priority", F.col("priority"), F.col("n")),
        _measure(frequencies("project"), "project", F.col("project"), F.col("n")),
        _measure(top10("issue_type"), "issue_type_top10", F.col("issue_type"), F.col("n")),
        _measure(top10("status"), "status_top10", F.col("status"), F.col("n")),
        _measure(uniq, "unique_issue_keys", F.lit(None), F.col("unique_issue_keys")),
        _measure(uniq, "duplicate_issue_keys", F.lit(None), F.col("duplicate_issue_keys")),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    if out_dir:
        write_report(prof.schema_document(report, EXPORT_COLUMNS), f"{out_dir}/schema_report")
        preview_export(spark, tables_dir, out_dir=out_dir)
    return report
