"""Jobs given an output folder write every stage they promise."""

from __future__ import annotations

import json
import os

from triagebox.plans import gate_jobs


def _json_lines(folder):
    out = []
    for root, _, files in os.walk(folder):
        for f in files:
            if f.endswith(".json"):
                out += [json.loads(line) for line in open(os.path.join(root, f))]
    return out


def test_readiness_triage_writes_every_stage(spark, sf0001, workdir):
    out = os.path.join(workdir, "run")
    summary = gate_jobs.readiness_triage(spark, sf0001, out_dir=out).orderBy("K").collect()
    for name in ("processed", "text_report", "baseline", "quarantine", "scores", "ready", "gate_report_per_k", "gate_report_all"):
        assert os.path.isdir(os.path.join(out, name)), name
    assert sorted(d for d in os.listdir(os.path.join(out, "ready")) if d.startswith("K=")) == ["K=100", "K=250", "K=50", "K=500"]
    (combined,) = _json_lines(os.path.join(out, "gate_report_all"))
    assert combined.pop("gate_rule") == "LOCKED_GATE_V2" and None not in combined.pop("thresholds").values()
    assert [(int(k), r["K"], r["ready_count"]) for k, r in combined.items()] == [(r["K"], r["K"], r["ready_count"]) for r in summary]
    per_k = sorted(_json_lines(os.path.join(out, "gate_report_per_k")), key=lambda r: r["baseline_count"])
    assert [r["deferred_reason_counts"] for r in per_k] == [r["deferred_reason_counts"] for r in combined.values()]
    ready = spark.read.parquet(os.path.join(out, "ready"))
    assert ready.where("size(gate_reasons) > 0").count() == 0


def test_storage_fallbacks_without_jvm_view(spark, workdir, monkeypatch):
    """The DataFrame-reader fallbacks answer like the file-system calls."""
    from triagebox.sources import storage

    path = os.path.join(workdir, "t")
    spark.range(3).write.parquet(os.path.join(path, "batch_id=0", "attempt=a1"))
    spark.range(3).write.parquet(os.path.join(path, "batch_id=1", "attempt=a2"))
    with_jvm = (storage.exists(spark, path), storage.is_complete(spark, f"{path}/batch_id=0/attempt=a1"),
                sorted(storage.children(spark, path)), storage.completed_attempts(spark, path))
    monkeypatch.setattr(storage, "hadoop_filesystem", lambda spark, p: None)
    without = (storage.exists(spark, path), storage.is_complete(spark, f"{path}/batch_id=0/attempt=a1"),
               sorted(storage.children(spark, path)), storage.completed_attempts(spark, path))
    assert with_jvm == without
    assert without[2] == ["batch_id=0", "batch_id=1"] and len(without[3]) == 2
    assert not storage.exists(spark, os.path.join(workdir, "missing"))


def test_selection_without_ready_issues_gets_an_empty_set(spark, workdir):
    from tables import export_rows, write_tables

    configs = [("q_decile", None, None, None, None, None, None, None)]
    sheet = [(1, "A-2", "0.5", "0.5", "0.5", None, None, None)]  # the first issue has no scores
    folder = write_tables(spark, f"{workdir}/in", export=export_rows([("A-1", "Blocker", "1"), ("A-2", "Major", "2")]), sheet=sheet, configs=configs)
    gate_jobs.ready_issues(spark, folder, ks=[1, 2], out_dir=f"{workdir}/out").collect()
    assert {d for d in os.listdir(f"{workdir}/out/ready") if d.startswith("K=")} == {"K=1", "K=2"}
    assert spark.read.parquet(f"{workdir}/out/ready/K=1").count() == 0
    assert [r["issue_key"] for r in spark.read.parquet(f"{workdir}/out/ready").collect()] == ["A-2"]
