"""Gating selections that were frozen earlier.

A team commits to a top-K selection and works from it while exports keep arriving. The selection is
saved once (``freeze_topk_sets`` or ``baseline_prefix_sets`` with an output folder) together with a record of the inputs it
came from. Gating it later keeps its rows and ranks, whatever has happened to the export since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagebox.errors import ValidationError
from triagebox.operators.baseline import normalize_ks
from triagebox.operators.scores import BROADCAST_KEYS
from triagebox.plans.backlog import issue_identity, newest_lines
from triagebox.plans.gate_jobs import DEFAULT_CONFIG, gate_run, write_gate_outputs
from triagebox.plans.stages import Stages
from triagebox.session import checkpoint_root
from triagebox.sources.runs import records_settings
from triagebox.sources.storage import children, is_complete


def read_selection(spark: SparkSession, selection_dir: str, ks=None) -> tuple[DataFrame, list[int]]:
    """The rows of the largest requested selection saved in ``selection_dir``, and the sizes requested.

    By default every saved size; a size that was never frozen is refused.
    """
    path = f"{selection_dir.rstrip('/')}/topk_sets"
    if not is_complete(spark, path):
        raise ValidationError(f"{selection_dir} holds no completed selection")
    sets = spark.read.parquet(path)
    saved = sorted(int(name.removeprefix("K=")) for name in children(spark, path) if name.startswith("K="))
    ks = saved if ks is None else normalize_ks(ks)
    if not set(ks) <= set(saved):
        raise ValidationError(f"selections of {sorted(set(ks) - set(saved))} issues were not frozen in {selection_dir}; it has {saved}")
    return sets.where(F.col("K") == max(ks)).drop("K"), ks


def with_present_status(selection: DataFrame, export: DataFrame, rows_bound: int) -> DataFrame:
    """Add ``present_status``: the status of each selected issue's current line in ``export``."""
    key, own_line = issue_identity()
    marks = selection.select(key.alias("_key"), own_line.alias("_line")).distinct()
    lines = export.select("line_no", "issue_key", "updated_ts", "status", own_line.alias("_own"))
    same = F.col("issue_key").eqNullSafe(F.col("_key")) & F.col("_own").eqNullSafe(F.col("_line"))
    ours = lines.join(F.broadcast(marks) if rows_bound <= BROADCAST_KEYS else marks, same, "left_semi").drop("_own")
    present = newest_lines(ours).select(key.alias("_key"), own_line.alias("_line"), F.col("status").alias("present_status"))
    return selection.withColumn("_own", own_line).join(present, same, "left").drop("_own", "_key", "_line")


@records_settings
def gate_saved_selection(
    spark: SparkSession, tables_dir: str, selection_dir: str, config_id: str = DEFAULT_CONFIG, ks=None, out_dir: str | None = None
) -> DataFrame:
    """Gate the selections saved in ``selection_dir`` with the scores and configurations of ``tables_dir``.

    Nothing is ranked again, added or replaced. Each row also shows the issue's status when it was frozen and now.
    """
    selection, ks = read_selection(spark, selection_dir, ks)
    stages = Stages(spark, tables_dir)
    stages.config(config_id)  # refuse a bad configuration before any work
    checkpoint_root(spark)
    selection = with_present_status(selection, stages.export, max(ks)).checkpoint(eager=True)  # read by every report
    run = gate_run(spark, tables_dir, config_id, ks, stages=stages, selection=selection)
    if out_dir:
        write_gate_outputs(spark, run, out_dir)
    return run.gated.select(
        "K", "rank_priority_only", "line_no", "issue_key", F.col("status").alias("frozen_status"), "present_status",
        "score_line_no", "C", "S", "V", "gate_reasons", "is_ready",
    )
