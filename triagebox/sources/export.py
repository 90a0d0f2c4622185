"""The tracker export: ten text columns plus the line number that keeps file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagebox.errors import SchemaError
from triagebox.functions.missing import null_if_missing
from triagebox.sources.tables import read_table

# The export's fixed text columns, in file order.
EXPORT_COLUMNS: tuple[str, ...] = (
    "internal_id",
    "issue_key",
    "project",
    "created_ts",
    "updated_ts",
    "issue_type",
    "status",
    "priority",
    "summary",
    "description",
)


def require_columns(df: DataFrame, columns, what: str) -> None:
    """Raise SchemaError naming every column of ``columns`` that ``df`` lacks (exact names)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise SchemaError(f"{what} lacks columns {missing}; it has {df.columns}")


def load_issue_export(raw: DataFrame) -> DataFrame:
    """Enforce the export schema and turn missing tokens into NULL.

    Keeps every line (repeated lines and keys included) and every other value byte for byte.
    Applying it to its own output changes nothing.
    """
    require_columns(raw, ("line_no",) + EXPORT_COLUMNS, "issue export")
    return raw.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        *[null_if_missing(F.col(c).cast("string")).alias(c) for c in EXPORT_COLUMNS],
    )


def read_issue_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_issue_export(read_table(spark, tables_dir, "issue_export"))
