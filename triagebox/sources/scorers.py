"""Outputs of the three readiness scorers and the names their score columns may carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagebox.errors import SchemaError
from triagebox.functions.numbers import parse_number
from triagebox.sources.tables import read_table

# Accepted names of each score column, first present wins (exact, case-sensitive).
SCORE_NAME_CANDIDATES: dict[str, tuple[str, ...]] = {
    "C": ("Criticality", "criticality", "C", "criticality_score"),
    "S": ("S_final_sys", "specificity", "S", "specificity_score"),
    "V": ("V_final", "volatility", "V", "volatility_score"),
}

# Table holding each scorer's output.
SCORER_TABLES: dict[str, str] = {
    "C": "criticality_scored",
    "S": "specificity_scores",
    "V": "volatility_scores",
}


def resolve_score_column(columns, score: str) -> str:
    """First accepted name of ``score`` among ``columns``; every output must also carry req_id."""
    columns = list(columns)
    if "req_id" not in columns:
        raise SchemaError(f"scorer output for {score} lacks req_id; it has {columns}")
    for name in SCORE_NAME_CANDIDATES[score]:
        if name in columns:
            return name
    raise SchemaError(f"none of {list(SCORE_NAME_CANDIDATES[score])} found among {columns}")


def select_exact(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Project columns picked by exact, case-sensitive name, renamed as ``{source: target}``.

    Spark resolves names case-insensitively and fails when ``Criticality`` and
    ``criticality`` both exist, so columns are renamed by position first.
    """
    positional = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    index = {name: i for i, name in enumerate(df.columns)}
    return positional.select(*[F.col(f"_c{index[src]}").alias(dst) for src, dst in names.items()])


def read_scorer_output(df: DataFrame, score: str, line_col: str) -> DataFrame:
    """``key``, the parsed score under its letter, and the output's line number as ``line_col``."""
    column = resolve_score_column(df.columns, score)
    picked = select_exact(df, {"req_id": "key", column: score, "line_no": line_col})
    return picked.select(
        F.col("key").cast("string").alias("key"),
        parse_number(F.col(score).cast("string")).alias(score),
        F.col(line_col).cast("bigint").alias(line_col),
    )


def read_scorer_table(spark: SparkSession, tables_dir: str, score: str) -> DataFrame:
    return read_table(spark, tables_dir, SCORER_TABLES[score])
