"""Errors that name everything, output folders used again, hot keys, odd CSV rows and empty exports."""

from __future__ import annotations

import json
import os

import pytest
from triagebox.__main__ import main
from triagebox.errors import ValidationError
from triagebox.operators.scores import merge_scorer_outputs
from triagebox.plans import export_jobs, gate_jobs
from triagebox.sources.files import read_issue_export_csv, read_stage_table
from triagebox.sources.runs import OutputMismatchError


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_output_folder_serves_one_set_of_inputs_and_settings(spark, sf0001, sf001, workdir):
    out = os.path.join(workdir, "run")
    first = gate_jobs.ready_issues(spark, sf0001, out_dir=out).count()
    assert gate_jobs.ready_issues(spark, sf0001, out_dir=out).count() == first
    with pytest.raises(OutputMismatchError):
        gate_jobs.ready_issues(spark, sf001, out_dir=out)
    with pytest.raises(OutputMismatchError):
        gate_jobs.gate_report(spark, sf0001, config_id="another", out_dir=out)
    assert spark.read.parquet(f"{out}/ready").count() == first


def test_hot_and_missing_keys_are_merged_in_full_and_split(spark):
    def scores(name, hot, missing):
        keys = ["HOT"] * hot + [None] * missing + [f"K-{i}" for i in range(300)]
        return spark.createDataFrame([(i, key, "0.5") for i, key in enumerate(keys)], f"line_no bigint, req_id string, {name} string").repartition(8)

    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        merged = merge_scorer_outputs(scores("criticality", 4000, 3000), scores("S_final_sys", 3, 2), scores("V_final", 2, 1))
        found = {r["issue_key"]: 0 for r in merged.select("issue_key").distinct().collect()}
        rows = merged.collect()
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in small:
            spark.conf.unset(key)
    for row in rows:
        found[row["issue_key"]] += 1
    assert found.pop("HOT") == 4000 * 3 * 2 and found.pop(None) == 3000 * 2 and set(found.values()) == {1} and len(found) == 300
    assert "skew=true" in plan


def test_long_csv_rows_fail_even_after_an_empty_field(spark, workdir):
    good = '1,A-1,A,1,2,Bug,Open,Major,"a, ""quoted""\nsummary",text\n2,A-2,A\n'
    rows = read_issue_export_csv(spark, _write(f"{workdir}/good.csv", good)).orderBy("line_no").collect()
    assert [(r["issue_key"], r["summary"]) for r in rows] == [("A-1", 'a, "quoted"\nsummary'), ("A-2", None)]
    for extra in ("x", ",x", ","):
        with pytest.raises(ValidationError):
            read_issue_export_csv(spark, _write(f"{workdir}/long{len(extra)}{extra[-1] == 'x'}.csv", f"{good}3,A-3,A,1,2,Bug,Open,Major,s,d,{extra}\n"))


def test_stage_tables_read_missing_tokens_as_null(spark, workdir):
    rows = read_stage_table(spark, _write(f"{workdir}/stage.csv", "issue_key,status\nNA,Open\nA-1,None\n")).collect()
    assert [tuple(r) for r in rows] == [(None, "Open"), ("A-1", None)]


def test_import_command_feeds_the_jobs(spark, workdir):
    source = _write(f"{workdir}/export.csv", "1,A-1,A,1,2,Bug,Open,Major,s,d\n")
    assert main(["import_export", source, f"{workdir}/tables"]) == 0
    assert export_jobs.priority_counts(spark, f"{workdir}/tables").collect()[0]["n"] == 1
