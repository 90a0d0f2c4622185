"""Profiles of a table: missing values, value frequencies, key uniqueness and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_profile(df: DataFrame, columns, name_col: str = "column_name", missing_col: str = "missing") -> DataFrame:
    """One row per column: ``rows`` and the number of NULL values, from a single aggregation."""
    columns = list(columns)
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(columns)],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"_m{i}").alias("m")) for i, c in enumerate(columns)])
    )
    return wide.select(F.col("_rows").alias("rows"), stacked.alias("_x")).select(
        F.col("_x.c").alias(name_col), "rows", F.col("_x.m").cast("bigint").alias(missing_col)
    )


def value_counts(df: DataFrame, col: str, count_col: str = "n") -> DataFrame:
    """Rows per distinct non-NULL value (exact text); partial aggregation bounds hot values."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_col))


def top_values(df: DataFrame, col: str, n: int = 10, pos_col: str = "pos") -> DataFrame:
    """The ``n`` most frequent non-NULL values, count descending then value ascending."""
    order = [F.col("n").desc(), F.col(col).asc()]
    head = value_counts(df, col).orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias(pos_col), col, "n")


def key_uniqueness(df: DataFrame, key: str = "issue_key") -> DataFrame:
    """rows, distinct non-NULL keys, and duplicates = rows - distinct (each NULL key counts)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(key)).alias("unique_issue_keys"),
    ).withColumn("duplicate_issue_keys", F.col("rows") - F.col("unique_issue_keys"))


def content_hash(columns) -> Column:
    """SHA-256 of a row's content. As JSON with its nulls, different contents give different texts."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def duplicate_keys(df: DataFrame, key: str, content_columns) -> DataFrame:
    """Keys on two or more lines: line count, distinct contents, first and last line.

    Only keys, hashes and line numbers are shuffled, and a hot key is combined in every task first.
    """
    versions = (
        df.where(F.col(key).isNotNull())
        .select(key, "line_no", content_hash(content_columns).alias("_hash"))
        .groupBy(key, "_hash")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("line_no").alias("_first"), F.max("line_no").alias("_last"))
    )
    return (
        versions.groupBy(key)
        .agg(
            F.sum("_n").alias("n_lines"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("_first").alias("first_line_no"),
            F.max("_last").alias("last_line_no"),
        )
        .where(F.col("n_lines") > 1)
    )


def duplicate_rows(df: DataFrame, content_columns, key: str = "issue_key") -> DataFrame:
    """Groups of two or more lines alike in every content column (NULLs equal), found by hash."""
    return (
        df.select(key, "line_no", content_hash(content_columns).alias("_hash"))
        .groupBy("_hash")
        .agg(F.min("line_no").alias("first_line_no"), F.min(key).alias(key), F.count(F.lit(1)).alias("n_lines"))
        .where(F.col("n_lines") > 1)
        .drop("_hash")
    )


def schema_document(report: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The (measure, item, n) rows of a schema report as one nested row."""

    def number(measure: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col("n"))).alias(measure)

    def counts(measure: str, name: str) -> Column:
        entries = F.collect_list(F.when(F.col("measure") == measure, F.struct("item", "n")))
        return F.map_from_entries(F.array_sort(entries)).alias(name)

    return report.agg(
        number("rows"),
        F.array(*map(F.lit, columns)).alias("columns"),
        counts("missing", "missing_per_column"),
        counts("issue_type_top10", "issue_type_counts_top10"),
        counts("priority", "priority_counts"),
        counts("status_top10", "status_counts_top10"),
        counts("project", "project_counts"),
        number("unique_issue_keys"),
        number("duplicate_issue_keys"),
    )
