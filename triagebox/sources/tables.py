"""Locating the input tables of a triage run.

A run reads its inputs from one folder that holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a directory of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily scan one input table; column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(tables_dir, name))
