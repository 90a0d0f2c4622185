"""A stored backlog with one current row per issue, kept up to date as newer exports arrive.

Every refresh writes a new version next to the earlier ones and never changes those, so readers
of an older version are not disturbed and a refresh that breaks off leaves the last complete
version in force.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagebox.functions.numbers import parse_number
from triagebox.sources.export import load_issue_export
from triagebox.sources.storage import children, is_complete

VERSION = "version="


def current_issues(lines: DataFrame) -> DataFrame:
    """The current line of every issue: the one updated last, of equals the last in file order.

    An update time that is missing or no number counts as oldest. A line without an issue key
    stands for itself. Repeated lines count once. The result does not depend on the lines' order.
    """
    return newest_lines(load_issue_export(lines))


def issue_identity() -> tuple[Column, Column]:
    """What tells issues apart: the key, and for a line without one its number. Both may be NULL."""
    return F.col("issue_key"), F.when(F.col("issue_key").isNull(), F.col("line_no"))


def newest_lines(lines: DataFrame) -> DataFrame:
    """``current_issues`` of lines already loaded, carrying only the columns they have."""
    key, own_line = issue_identity()
    newest = F.max_by(F.struct(*lines.columns), F.struct(parse_number(F.col("updated_ts")), "line_no"))
    return lines.groupBy(key.alias("_key"), own_line.alias("_line")).agg(newest.alias("_row")).select("_row.*")


def _versions(spark: SparkSession, store: str) -> list[int]:
    return sorted(int(name.removeprefix(VERSION)) for name in children(spark, store) if name.startswith(VERSION))


def read_backlog(spark: SparkSession, store: str) -> DataFrame | None:
    """The latest complete version of the backlog in ``store``; None before the first delivery."""
    for version in reversed(_versions(spark, store)):
        path = f"{store.rstrip('/')}/{VERSION}{version}"
        if is_complete(spark, path):
            return spark.read.parquet(path)
    return None


def refresh_backlog(spark: SparkSession, store: str, delivery: DataFrame) -> DataFrame:
    """Apply an export's lines to the backlog in ``store`` and return the new version.

    Deliveries may come late, overlap or be applied twice: the outcome is that of all lines read at once.
    """
    stored = read_backlog(spark, store)
    lines = load_issue_export(delivery)
    version = max(_versions(spark, store), default=0) + 1
    current_issues(lines if stored is None else stored.unionByName(lines)).write.parquet(f"{store.rstrip('/')}/{VERSION}{version}")
    return read_backlog(spark, store)
