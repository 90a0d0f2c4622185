"""Physical plans: no Python in the hot path, bounded top-K, broadcast of bounded sides,
no single-partition sort of a whole table."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from triagebox.operators.baseline import rank_order, rank_top
from triagebox.operators.scores import attach_scores
from triagebox.plans import catalog
from triagebox.plans import gate_jobs, text_jobs
from triagebox.plans.stages import Stages


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_gate_plan_is_native_and_bounded(spark, sf001):
    plan = _plan(gate_jobs.apply_readiness_gate(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_score_table_stays_where_it_lies(spark, sf001):
    """Without automatic broadcasts, as for a large table, only score rows of selected issues move."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stages = Stages(spark, sf001)
        plan = attach_scores(stages.top(50), stages.score_sheet, 50)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    semi = next(line for line in plan.splitlines() if "LeftSemi" in line)
    assert "BroadcastHashJoin" in semi and "BuildRight" in semi
    below = plan[plan.index(semi) :].splitlines()
    assert any("FileScan parquet" in line for line in below) and not any("Exchange" in line for line in below)


def test_selection_is_a_bounded_top_k(spark, sf001):
    stages = Stages(spark, sf001)
    plan = _plan(rank_top(stages.valid, 500, stages.export_partitions))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan  # no full sort of the table for a top-K


def test_text_normalised_once_per_row(spark, sf001):
    plan = _plan(Stages(spark, sf001).kept.select("line_no", "text"))
    assert plan.count("regexp_replace(") == 1


def test_scan_is_pruned_and_filters_pushed(spark, sf001):
    plan = _plan(text_jobs.text_filter_counts(spark, sf001))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "summary" in schema and "description" not in schema and "project" not in schema
    plan = _plan(Stages(spark, sf001).export.where("line_no < 10").select("line_no"))
    assert "LessThan(line_no,10)" in plan


def test_full_rank_is_range_partitioned(spark, sf001):
    valid = Stages(spark, sf001).valid
    plan = _plan(valid.orderBy(*rank_order()))
    assert "rangepartitioning" in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", sorted(n for n in catalog.jobs() if not n.startswith("stream_") and n not in catalog.REFUSING_JOBS))
def test_no_python_in_any_job_plan(spark, sf001, name):
    plan = _plan(catalog.jobs()[name](spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert python_node not in plan, f"{name} runs Python: {python_node}"
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
