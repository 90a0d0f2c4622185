"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import pytest

from tables import data_root
from triagebox.plans import approx_jobs, export_jobs, gate_jobs, text_jobs
from triagebox.plans.stages import Stages
from triagebox.operators.quantiles import exact_quantiles


def test_distinct_keys_within_five_percent(spark, sf001):
    approx = approx_jobs.approx_distinct_issue_keys(spark, sf001).collect()[0][0]
    exact = export_jobs.issue_key_uniqueness(spark, sf001).collect()[0]["unique_issue_keys"]
    assert abs(approx - exact) <= 0.05 * exact


def test_project_counts_cover_frequent_projects(spark, sf001):
    n = Stages(spark, sf001).export.count()
    exact = dict(export_jobs.project_counts(spark, sf001).collect())
    approx = dict(approx_jobs.approx_project_counts(spark, sf001).collect())
    for project, count in exact.items():
        if count >= 0.01 * n:
            assert project in approx
    for project, count in approx.items():
        assert abs(count - exact[project]) <= 0.001 * n


def test_text_length_quantile_ranks(spark, sf001):
    lengths = sorted(r[0] for r in text_jobs.normalize_issue_text(spark, sf001).select("text_len").collect())
    n = len(lengths)
    rows = approx_jobs.approx_text_length_quantiles(spark, sf001).orderBy("p").collect()
    assert [r["p"] for r in rows] == [0.25, 0.5, 0.75, 0.9, 0.99]
    values = [r["value"] for r in rows]
    assert values == sorted(values)
    for r in rows:
        assert r["value"] in lengths
        assert sum(1 for x in lengths if x < r["value"]) <= (r["p"] + 0.01) * n
        assert sum(1 for x in lengths if x <= r["value"]) >= (r["p"] - 0.01) * n


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_gate_thresholds_within_band(spark, scale):
    folder = os.path.join(data_root(), scale)
    sheet = Stages(spark, folder).score_sheet
    exact = {r["config_id"]: r for r in gate_jobs.gate_thresholds(spark, folder).collect()}
    for r in approx_jobs.approx_gate_thresholds(spark, folder).collect():
        for col, level in (("S", r["S_min_quantile"]), ("V", r["V_max_quantile"])):
            lo = exact_quantiles(sheet, col, [max(0.0, level - 0.005)])[max(0.0, level - 0.005)]
            hi = exact_quantiles(sheet, col, [min(1.0, level + 0.005)])[min(1.0, level + 0.005)]
            assert lo <= r[f"{col}_q"] <= hi
        assert r["config_id"] in exact
