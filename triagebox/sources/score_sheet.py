"""The hand-kept score sheet: C, S and V per issue key, as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagebox.functions.missing import null_if_missing
from triagebox.functions.numbers import parse_number
from triagebox.sources.export import require_columns
from triagebox.sources.tables import read_table

SCORE_COLUMNS: tuple[str, ...] = ("C", "S", "V")
REASON_COLUMNS: tuple[str, ...] = ("reason_C", "reason_S", "reason_V")


def load_score_sheet(raw: DataFrame) -> DataFrame:
    """Parse scores by the number rule; unparsable texts become NULL, values outside 0..1 stay."""
    require_columns(raw, ("line_no", "issue_key") + SCORE_COLUMNS, "score sheet")
    reasons = [
        null_if_missing(F.col(c).cast("string")).alias(c) if c in raw.columns else F.lit(None).cast("string").alias(c)
        for c in REASON_COLUMNS
    ]
    return raw.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        null_if_missing(F.col("issue_key").cast("string")).alias("issue_key"),
        *[parse_number(F.col(c).cast("string")).alias(c) for c in SCORE_COLUMNS],
        *reasons,
    )


def read_score_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_score_sheet(read_table(spark, tables_dir, "score_sheet"))
