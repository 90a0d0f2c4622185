"""Score-column resolution, merging, strict attachment, preflight and audits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tables import export_rows, write_tables
from triagebox.errors import SchemaError, ValidationError
from triagebox.operators import frequent_keys as fk
from triagebox.operators.audit import score_stats
from triagebox.operators.scores import merge_scorer_outputs, missing_scorer_columns
from triagebox.plans import score_jobs
from triagebox.sources.scorers import resolve_score_column, select_exact


def test_resolve_first_accepted_name():
    assert resolve_score_column(["req_id", "C", "criticality"], "C") == "criticality"
    assert resolve_score_column(["req_id", "V_final", "V"], "V") == "V_final"
    with pytest.raises(SchemaError):
        resolve_score_column(["req_id", "score"], "S")
    with pytest.raises(SchemaError):
        resolve_score_column(["criticality"], "C")


def test_select_exact_with_case_clash(spark):
    df = spark.createDataFrame([("k", "1", "2")], "req_id string, Criticality string, criticality string")
    assert select_exact(df, {"criticality": "C"}).collect()[0]["C"] == "2"


def test_merge_drops_absent_keys_and_multiplies_repeats(spark):
    c = spark.createDataFrame([(1, "A", "0.1"), (2, "A", "0.2"), (3, "B", "0.3"), (4, None, "0.4")], "line_no bigint, req_id string, criticality string")
    s = spark.createDataFrame([(1, "A", "0.5"), (2, "A", "0.6"), (3, "A", "bad"), (4, "B", "0.7"), (5, None, "0.8")], "line_no bigint, req_id string, S_final_sys string")
    v = spark.createDataFrame([(1, "A", "7.5e-01"), (2, None, "0.9")], "line_no bigint, req_id string, V_final string")
    rows = merge_scorer_outputs(c, s, v).collect()
    assert len([r for r in rows if r["issue_key"] == "A"]) == 6
    assert not [r for r in rows if r["issue_key"] == "B"]
    assert len([r for r in rows if r["issue_key"] is None]) == 1
    assert {r["S"] for r in rows if r["issue_key"] == "A"} == {0.5, 0.6, None}
    assert {r["V"] for r in rows if r["issue_key"] == "A"} == {0.75}


def test_merge_spreads_frequent_keys_over_tasks(spark, monkeypatch):
    """Half of all rows share one key and many have none; no setting of the session splits them."""
    def output(name, hot, missing):
        keys = ["HOT"] * hot + [None] * missing + [f"K-{i}" for i in range(200)]
        return spark.createDataFrame([(i, key, str(i)) for i, key in enumerate(keys)], f"line_no bigint, req_id string, {name} string")

    inputs = output("criticality", 600, 90), output("S_final_sys", 70, 4), output("V_final", 2, 1)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        plain = sorted(map(str, merge_scorer_outputs(*inputs).collect()))
        monkeypatch.setattr(fk, "KEY_ROWS", 50)
        merged = merge_scorer_outputs(*inputs)
        assert sorted(map(str, merged.collect())) == plain and len(plain) == 600 * 70 * 2 + 90 * 4 + 200
        tasks = merged.where("issue_key = 'HOT'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(tasks) == 8 and max(row["count"] for row in tasks) < len(plain) / 4


def test_preflight_without_source():
    cols = ["req_id", "system", "class"]
    assert missing_scorer_columns(cols) == [("specificity", "source")]
    assert missing_scorer_columns(cols + ["source"]) == []


@pytest.mark.parametrize("values,expected", [([1, 1, 2], True), ([3, 2, 2], True), ([1, 3, 2], False),
                                             ([1, None, 2], False), ([5], True), ([], True), ([None], False)])
def test_monotonic_examples(spark, values, expected):
    rows = [(i, None if v is None else float(v), 0.0, 0.0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "line_no bigint, C double, S double, V double")
    out = {r["score"]: r["monotonic"] for r in score_stats(df, ["line_no"]).collect()}
    assert out["C"] is expected


@pytest.mark.parametrize("values,expected", [([1, 2, 2, 3, 5], True), ([5, 4, 4, 1, 0], True), ([1, 2, 1, 2, 3], False), ([1, 5, 2, 3, 4], False)])
def test_monotonic_across_ranges(spark, monkeypatch, values, expected):
    """A change of direction shows inside a range of lines and between two ranges."""
    monkeypatch.setattr("triagebox.operators.audit.RANGE_LINES", 2)
    df = spark.createDataFrame([(i, float(v), 0.0, 0.0) for i, v in enumerate(values)], "line_no bigint, C double, S double, V double")
    out = {r["score"]: r["monotonic"] for r in score_stats(df, ["line_no"]).collect()}
    assert out == {"C": expected, "S": True, "V": True}


def _strict_folder(spark, workdir, sheet):
    export = export_rows([("A-1", "Blocker", "1"), ("A-2", "Major", "2")])
    return write_tables(spark, workdir, export=export, sheet=sheet, configs=[])


def test_strict_join_fails_on_repeated_key(spark, workdir):
    sheet = [(1, "A-1", "0.5", "0.5", "0.5", None, None, None), (2, "A-2", "0.5", "0.5", "0.5", None, None, None),
             (3, "Z-9", "0.5", "0.5", "0.5", None, None, None), (4, "Z-9", "0.5", "0.5", "0.5", None, None, None)]
    with pytest.raises(ValidationError, match="Z-9"):
        score_jobs.attach_scores_strict(spark, _strict_folder(spark, workdir, sheet), K=2)


def test_strict_join_fails_on_missing_score(spark, workdir):
    sheet = [(1, "A-1", "0.5", "NaN", "0.5", None, None, None), (2, "A-2", "0.5", "0.5", "0.5", None, None, None)]
    with pytest.raises(ValidationError, match="A-1"):
        score_jobs.attach_scores_strict(spark, _strict_folder(spark, workdir, sheet), K=2)


def test_strict_join_annotates(spark, workdir):
    sheet = [(1, "A-1", "0.5", "0.6", "0.7", "why", None, None), (2, "A-2", "0.1", "0.2", "0.3", None, None, None)]
    out = score_jobs.attach_scores_strict(spark, _strict_folder(spark, workdir, sheet), K=2).orderBy("rank_priority_only").collect()
    assert [(r["set_name"], r["issue_key"], r["C"], r["reason_C"]) for r in out] == [
        ("baseline_topk_2", "A-1", 0.5, "why"), ("baseline_topk_2", "A-2", 0.1, None)]


def test_saved_scorer_outputs_are_reused(spark, workdir):
    scorers = {
        "criticality_scored": ([(1, "A-1", "0.5")], "line_no bigint, req_id string, criticality string"),
        "specificity_scores": ([(1, "A-1", "0.6")], "line_no bigint, req_id string, S_final_sys string"),
        "volatility_scores": ([(1, "A-1", "0.7")], "line_no bigint, req_id string, V_final string"),
    }
    folder = write_tables(spark, workdir + "/in", export=export_rows([("A-1", "Major", "1")]), scorers=scorers)
    calls = []

    def counting(name):
        def run(prepared):
            calls.append(name)
            table = {"criticality": "criticality_scored", "specificity": "specificity_scores", "volatility": "volatility_scores"}[name]
            return spark.read.parquet(f"{folder}/{table}.parquet")
        return run

    runners = {n: counting(n) for n in ("criticality", "specificity", "volatility")}
    first = score_jobs.run_readiness_scoring(spark, folder, runners, K=1, cache_dir=workdir + "/cache").collect()
    second = score_jobs.run_readiness_scoring(spark, folder, runners, K=1, cache_dir=workdir + "/cache").collect()
    assert calls == ["criticality", "specificity", "volatility"]
    assert first == second and [(r["C"], r["S"], r["V"]) for r in first] == [(0.5, 0.6, 0.7)]
