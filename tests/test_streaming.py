"""Streaming jobs end with the batch result, across a stop and a restart."""

from __future__ import annotations

import os

import pytest

from tables import EXPORT_SCHEMA, export_rows
from triagebox.plans import export_jobs, text_jobs
from triagebox.streaming import stream_jobs


def _export_in_parts(spark, folder, rows, parts):
    """Write the export as a folder of part files, one per slice, so it streams in batches."""
    path = os.path.join(folder, "issue_export.parquet")
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, EXPORT_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return path


def _specs(n):
    prios = ["Blocker", "Major", "major", "Minor", None]
    return [(f"S-{i % 37}", prios[i % 5], str(1000 + i)) for i in range(n)]


def test_build_text_resumes_without_loss_or_repeats(spark, workdir):
    rows = export_rows(_specs(90))
    rows[3] = rows[3][:9] + ("short", None)
    tables = os.path.join(workdir, "in")
    _export_in_parts(spark, tables, rows[:60], 2)
    out = os.path.join(workdir, "out")
    first = stream_jobs.stream_build_text(spark, tables, out_dir=out, max_files_per_trigger=1)
    assert first.count() == 59
    _export_in_parts(spark, tables, rows[60:], 1)  # more export lines arrive after the stop
    final = stream_jobs.stream_build_text(spark, tables, out_dir=out, max_files_per_trigger=1)
    batch = text_jobs.build_text(spark, tables)
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, batch.collect()))


def test_priority_counts_resume(spark, workdir):
    rows = export_rows(_specs(50))
    tables = os.path.join(workdir, "in")
    _export_in_parts(spark, tables, rows[:30], 3)
    out = os.path.join(workdir, "out")
    stream_jobs.stream_priority_counts(spark, tables, out_dir=out, max_files_per_trigger=1).collect()
    _export_in_parts(spark, tables, rows[30:], 2)
    final = stream_jobs.stream_priority_counts(spark, tables, out_dir=out, max_files_per_trigger=1)
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, export_jobs.priority_counts(spark, tables).collect()))
    again = stream_jobs.stream_priority_counts(spark, tables, out_dir=out, max_files_per_trigger=1)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, final.collect()))


def _write_parts(spark, folder, name, rows, schema, parts):
    path = os.path.join(folder, f"{name}.parquet")
    size = max(1, (len(rows) + parts - 1) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(path)


def test_merge_streams_resume_and_match_batch(spark, workdir):
    from triagebox.plans import score_jobs

    keys = [f"M-{i % 9}" if i % 11 else None for i in range(40)]
    c = [(i + 1, k, f"0.{i % 10}") for i, k in enumerate(keys)]
    s = [(i + 1, k, "n/a" if i % 7 == 0 else f"0.{(i * 3) % 10}") for i, k in enumerate(reversed(keys))]
    v = [(i + 1, k, f"{i % 5}e-1") for i, k in enumerate(keys[::2])]
    schemas = {
        "criticality_scored": "line_no bigint, req_id string, criticality string",
        "specificity_scores": "line_no bigint, req_id string, S_final_sys string",
        "volatility_scores": "line_no bigint, req_id string, V_final string",
    }
    tables, out = os.path.join(workdir, "in"), os.path.join(workdir, "out")
    # First run: the C output complete, S and V only partly written.
    _write_parts(spark, tables, "criticality_scored", c, schemas["criticality_scored"], 2)
    _write_parts(spark, tables, "specificity_scores", s[:15], schemas["specificity_scores"], 2)
    _write_parts(spark, tables, "volatility_scores", v[:5], schemas["volatility_scores"], 1)
    stream_jobs.stream_merge_scorer_outputs(spark, tables, out_dir=out, max_files_per_trigger=1).collect()
    # The rest arrives; the restarted stream must end with the batch merge over everything.
    _write_parts(spark, tables, "specificity_scores", s[15:], schemas["specificity_scores"], 2)
    _write_parts(spark, tables, "volatility_scores", v[5:], schemas["volatility_scores"], 2)
    final = stream_jobs.stream_merge_scorer_outputs(spark, tables, out_dir=out, max_files_per_trigger=1)
    batch = score_jobs.merge_scorer_outputs(spark, tables)
    assert sorted(map(tuple, final.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


@pytest.mark.parametrize("config_id", ["q_decile", "abs"])
def test_streaming_gate_resumes_and_matches_batch(spark, workdir, config_id):
    from tables import CONFIG_SCHEMA, SHEET_SCHEMA
    from triagebox.plans import gate_jobs

    tables, out = os.path.join(workdir, "in"), os.path.join(workdir, "out")
    export = export_rows([(f"G-{i}", ["Blocker", "Major"][i % 2], str(500 - i)) for i in range(30)])
    _write_parts(spark, tables, "issue_export", export, EXPORT_SCHEMA, 1)
    configs = [("q_decile", "LOCKED_GATE_V2", None, None, None, 0.1, 0.9, None),
               ("abs", "LOCKED_GATE_V1", 0.2, 0.3, 0.8, None, None, None)]
    _write_parts(spark, tables, "gate_configs", configs, CONFIG_SCHEMA, 1)
    sheet = [(i + 1, f"G-{i % 34}", f"0.{i % 9}", f"0.{(i * 7) % 10}", "bad" if i == 4 else f"0.{(i * 3) % 10}", None, None, None)
             for i in range(45)]
    _write_parts(spark, tables, "score_sheet", sheet[:20], SHEET_SCHEMA, 2)
    run = dict(config_id=config_id, ks=[5, 10, 20], out_dir=out, max_files_per_trigger=1)
    stream_jobs.stream_readiness_gate(spark, tables, **run).collect()
    _write_parts(spark, tables, "score_sheet", sheet[20:], SHEET_SCHEMA, 3)
    final = stream_jobs.stream_readiness_gate(spark, tables, **run)
    batch = gate_jobs.apply_readiness_gate(spark, tables, config_id=config_id, ks=[5, 10, 20])
    assert sorted(map(tuple, final.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_single_file_detection_without_jvm_view(spark, sf001, workdir, monkeypatch):
    from triagebox.sources.tables import table_path
    from triagebox.streaming import sources

    folder_table = os.path.join(workdir, "t.parquet")
    spark.range(3).coalesce(1).write.parquet(folder_table)
    with_jvm = (sources._is_single_file(spark, table_path(sf001, "issue_export")), sources._is_single_file(spark, folder_table))
    monkeypatch.setattr(sources, "hadoop_filesystem", lambda spark, p: None)
    without = (sources._is_single_file(spark, table_path(sf001, "issue_export")), sources._is_single_file(spark, folder_table))
    assert with_jvm == without == (True, False)
