"""The readiness gate on a hand-made selection whose verdicts are worked out by hand."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tables import export_rows, write_tables
from triagebox.errors import ConfigError
from triagebox.operators import gate as g
from triagebox.operators.baseline import expand_ks
from triagebox.operators.scores import attach_scores
from triagebox.plans import gate_jobs
from triagebox.sources.configs import GateConfig

V1 = GateConfig("abs", "LOCKED_GATE_V1", 0.2, 0.1, 0.9)
V2 = GateConfig("q", "LOCKED_GATE_V2", S_min_quantile=0.1, V_max_quantile=0.9)

SCORES = {  # key: (C, S, V); T-6 has no score row
    "T-1": (0.9, 0.50, 0.50),
    "T-2": (0.9, 0.05, 0.95),
    "T-3": (0.9, 0.10, 0.90),
    "T-4": (0.1, 0.60, 0.20),
    "T-5": (None, 0.70, 0.30),
}
EXPECTED_V2 = {"T-1": [], "T-2": ["low_S_q", "high_V_q"], "T-3": [], "T-4": [], "T-5": ["missing_scores"], "T-6": ["missing_scores"]}
EXPECTED_V1 = {"T-1": [], "T-2": ["low_S", "high_V"], "T-3": [], "T-4": ["low_C"], "T-5": ["missing_scores"], "T-6": ["missing_scores"]}


def _selection(spark):
    return spark.createDataFrame([(i + 1, f"T-{i + 1}") for i in range(6)], "rank_priority_only bigint, issue_key string")


def _sheet(spark, duplicate_t1=False):
    rows = [(k, *v) for k, v in SCORES.items()] + [(f"X-{i}", 0.5, 0.5, 0.5) for i in range(1, 7)]
    if duplicate_t1:
        rows.append(("T-1", *SCORES["T-1"]))
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], "line_no bigint, issue_key string, C double, S double, V double")


def test_quantile_thresholds_over_whole_sheet(spark):
    t = g.quantile_thresholds(_sheet(spark), 0.1, 0.9)
    assert (t.S_q, t.V_q) == (0.10, 0.90)


@pytest.mark.parametrize("cfg,expected", [(V2, EXPECTED_V2), (V1, EXPECTED_V1)])
def test_reasons_by_hand(spark, cfg, expected):
    sheet = _sheet(spark)
    gated = g.apply_gate(attach_scores(_selection(spark), sheet, 6), cfg, g.thresholds_for(cfg, sheet))
    got = {r["issue_key"]: (r["gate_reasons"], r["is_ready"]) for r in gated.collect()}
    assert got == {k: (v, not v) for k, v in expected.items()}


@pytest.mark.parametrize("K", [6, 10])
def test_summary_and_reasons_v2(spark, K):
    sheet = _sheet(spark)
    selection = _selection(spark)
    gated = g.gate_by_k(attach_scores(selection, sheet, K), V2, g.thresholds_for(V2, sheet), [K])
    summary = g.gate_summary(spark, [K], selection, gated).collect()[0]
    assert (summary["baseline_count"], summary["ready_count"], summary["deferred_count"], summary["deferred_rate"]) == (6, 3, 3, 0.5)
    counts = {r["reason"]: r["n"] for r in g.reason_counts(gated).collect()}
    assert counts == {"low_S_q": 1, "high_V_q": 1, "missing_scores": 2}
    report = g.gate_report(g.gate_summary(spark, [K], selection, gated), g.reason_counts(gated), V2, g.thresholds_for(V2, sheet)).collect()[0]
    assert report["gate_rule"] == "LOCKED_GATE_V2" and report["S_q"] == 0.1 and report["deferred_reason_counts"] == counts


def test_repeated_score_key_counts_after_join(spark):
    sheet = _sheet(spark, duplicate_t1=True)
    selection = _selection(spark)
    gated = g.gate_by_k(attach_scores(selection, sheet, 6), V1, None, [6])
    s = g.gate_summary(spark, [6], selection, gated).collect()[0]
    assert (s["baseline_count"], s["ready_count"], s["deferred_count"]) == (6, 3, 4)


def test_verdict_does_not_depend_on_k(spark):
    sheet = _sheet(spark)
    gated = g.gate_by_k(attach_scores(_selection(spark), sheet, 6), V2, g.thresholds_for(V2, sheet), [2, 4, 6])
    verdicts = {}
    for r in gated.collect():
        verdicts.setdefault(r["issue_key"], set()).add(tuple(r["gate_reasons"]))
    assert all(len(v) == 1 for v in verdicts.values())


def test_empty_set_still_reports(spark):
    empty = _selection(spark).limit(0)
    gated = expand_ks(g.apply_gate(attach_scores(empty, _sheet(spark), 5), V1, None), [5])
    s = g.gate_summary(spark, [5], empty, gated).collect()
    assert [(r["K"], r["baseline_count"], r["deferred_rate"]) for r in s] == [(5, 0, 0.0)]


def test_config_validation():
    assert GateConfig("d").effective_rule == "LOCKED_GATE_V1"
    assert GateConfig("d").absolute_thresholds == (0.0, 0.0, 1.0)
    for bad in (GateConfig("x", "LOCKED_GATE_V3"), GateConfig("x", "locked_gate_v1"),
                GateConfig("x", "LOCKED_GATE_V2", S_min_quantile=0.1)):
        with pytest.raises(ConfigError):
            bad.validated()


def test_jobs_reject_bad_config_before_work(spark, workdir):
    # Made-up configs for the test: an unknown rule and an incomplete quantile config.
    configs = [("v3", "LOCKED_GATE_V3", None, None, None, None, None, None),
               ("half", "LOCKED_GATE_V2", None, None, None, 0.1, None, None),
               ("ok", None, None, None, None, None, None, None)]
    folder = write_tables(spark, workdir, export=export_rows([("A-1", "Major", "1")]), sheet=[], configs=configs)
    for cid in ("v3", "half", "missing"):
        with pytest.raises(ConfigError):
            gate_jobs.apply_readiness_gate(spark, folder, config_id=cid)
    sweep = {r["config_id"]: r["status"] for r in gate_jobs.gate_config_sweep(spark, folder, ks=[1]).collect()}
    assert sweep == {"v3": "rejected", "half": "rejected", "ok": "ok"}


_score = st.one_of(st.none(), st.sampled_from([0.0, 0.05, 0.1, 0.5, 0.9, 0.95, 1.0, 1.2]))


@settings(max_examples=12, deadline=None)
@given(scores=st.lists(st.tuples(_score, _score, _score), min_size=1, max_size=14), extra=st.integers(0, 6))
def test_gate_laws_with_unique_keys(spark, scores, extra):
    """Unique keys: ready + deferred = baseline per K, sets nest, verdicts ignore K."""
    n = len(scores)
    selection = spark.createDataFrame([(i + 1, f"T-{i + 1}") for i in range(n)], "rank_priority_only bigint, issue_key string")
    sheet_rows = [(i + 1, f"T-{i + 1}", *v) for i, v in enumerate(scores)] + [(100 + j, f"X-{j}", 0.5, 0.5, 0.5) for j in range(extra)]
    sheet = spark.createDataFrame(sheet_rows, "line_no bigint, issue_key string, C double, S double, V double")
    ks = sorted({1, max(1, n // 2), n, n + 3})
    for cfg in (V1, V2):
        gated_df = g.gate_by_k(attach_scores(selection, sheet, max(ks)), cfg, g.thresholds_for(cfg, sheet), ks)
        gated = gated_df.collect()
        summary = {r["K"]: r for r in g.gate_summary(spark, ks, selection, gated_df).collect()}
        for k in ks:
            assert summary[k]["ready_count"] + summary[k]["deferred_count"] == summary[k]["baseline_count"] == min(k, n)
        by_key = {}
        for r in gated:
            by_key.setdefault(r["issue_key"], set()).add((tuple(r["gate_reasons"]), r["is_ready"]))
        assert all(len(v) == 1 for v in by_key.values())
        sets = {k: {r["issue_key"] for r in gated if r["K"] == k} for k in ks}
        assert all(sets[a] <= sets[b] for a, b in zip(ks, ks[1:]))


def test_single_rule_jobs_refuse_the_other_rule(spark, sf001):
    with pytest.raises(ConfigError):
        gate_jobs.gate_absolute_rule(spark, sf001, config_id="q_decile")
    with pytest.raises(ConfigError):
        gate_jobs.gate_quantile_rule(spark, sf001, config_id="abs_strict")
    # A NULL rule means the absolute rule, with its default thresholds.
    assert gate_jobs.gate_absolute_rule(spark, sf001, config_id="default").count() > 0


def test_reports_carry_thresholds_only_for_the_quantile_rule(spark, sf001):
    v2 = gate_jobs.gate_report(spark, sf001, config_id="q_decile", ks=[50]).collect()[0]
    v1 = gate_jobs.gate_report(spark, sf001, config_id="abs_strict", ks=[50]).collect()[0]
    assert v2["gate_rule"] == "LOCKED_GATE_V2" and v2["S_q"] is not None and v2["S_min_quantile"] == 0.1
    assert v1["gate_rule"] == "LOCKED_GATE_V1" and v1["S_q"] is None and v1["V_max_quantile"] is None
