"""Writing small input folders for end-to-end job tests."""

from __future__ import annotations

import os

import pytest

EXPORT_SCHEMA = (
    "line_no bigint, internal_id string, issue_key string, project string, created_ts string, updated_ts string, "
    "issue_type string, status string, priority string, summary string, description string"
)
SHEET_SCHEMA = "line_no bigint, issue_key string, C string, S string, V string, reason_C string, reason_S string, reason_V string"
CONFIG_SCHEMA = (
    "config_id string, rule string, C_min double, S_min double, V_max double, S_min_quantile double, "
    "V_max_quantile double, notes string"
)
LONG = "an issue summary long enough to pass the length filter"


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def export_rows(specs):
    """Export rows from (key, priority, created_ts[, project]) tuples, in file order."""
    rows = []
    for i, spec in enumerate(specs):
        key, prio, ts = spec[:3]
        project = spec[3] if len(spec) > 3 else "P"
        rows.append((i + 1, str(1000 + i), key, project, ts, ts, "Bug", "Open", prio, f"{LONG} {key}", None))
    return rows


def write_tables(spark, folder: str, export=None, sheet=None, configs=None, scorers=None) -> str:
    os.makedirs(folder, exist_ok=True)

    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))

    if export is not None:
        put("issue_export", export, EXPORT_SCHEMA)
    if sheet is not None:
        put("score_sheet", sheet, SHEET_SCHEMA)
    if configs is not None:
        put("gate_configs", configs, CONFIG_SCHEMA)
    for name, (rows, schema) in (scorers or {}).items():
        put(name, rows, schema)
    return folder
