"""Comparing a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

from triagebox.sources.tables import table_path

TABLES = (
    "issue_export",
    "score_sheet",
    "criticality_scored",
    "specificity_scores",
    "volatility_scores",
    "gate_configs",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, places) + 0.0
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=False), places)
    if isinstance(value, dict):
        return tuple(sorted((_norm(k, places), _norm(v, places)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_result, duck_result, places: int = 6) -> str | None:
    """None when both results hold the same rows (any order); otherwise a description."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark {s_cols} vs reference {d_cols}"
    s = Counter(tuple(_norm(v, places) for v in r) for r in s_rows)
    d = Counter(tuple(_norm(v, places) for v in r) for r in d_rows)
    if s == d:
        return None
    only_s = list((s - d).elements())[:5]
    only_d = list((d - s).elements())[:5]
    return f"{len(s_rows)} vs {len(d_rows)} rows; only in spark: {only_s}; only in reference: {only_d}"
