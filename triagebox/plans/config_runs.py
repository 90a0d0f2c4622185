"""The gate under configurations given as JSON files, with one report document for each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagebox.operators import gate as g
from triagebox.operators.baseline import DEFAULT_KS, normalize_ks
from triagebox.operators.quantiles import exact_quantiles_by_column
from triagebox.operators.scores import attach_scores
from triagebox.plans.stages import Stages
from triagebox.session import checkpoint_root, side_by_side
from triagebox.sources.config_files import read_config_files
from triagebox.sources.configs import GateConfig
from triagebox.sources.documents import document_values, read_documents
from triagebox.sources.files import write_report, write_table
from triagebox.sources.storage import write_once


def gate_config_files(spark: SparkSession, tables_dir: str, config_path: str, out_dir: str, ks=DEFAULT_KS) -> dict[str, str]:
    """Run the gate for every configuration file at ``config_path``; returns the refused files with the reason.

    Writes to ``out_dir``: ``reports/<config>`` with one JSON object each, ``ready`` with the ready rows by config_id and K, and
    ``refused``. The selection is ranked and joined with its scores once for all configurations.
    """
    configs, refused = read_config_files(spark, config_path)
    write_table(spark.createDataFrame(sorted(refused.items()), "file string, reason string").coalesce(1), f"{out_dir}/refused", fmt="json")
    if not configs:
        return refused
    ks, stages = normalize_ks(ks), Stages(spark, tables_dir)
    levels = {"S": sorted({c.S_min_quantile for c in configs if c.is_quantile}), "V": sorted({c.V_max_quantile for c in configs if c.is_quantile})}
    found = exact_quantiles_by_column(stages.score_sheet, levels)
    checkpoint_root(spark)
    selection = stages.top(max(ks))
    joined = attach_scores(selection, stages.score_sheet, max(ks)).checkpoint(eager=True)

    def run(config: GateConfig) -> DataFrame:
        thresholds = g.Thresholds(found["S"][config.S_min_quantile], found["V"][config.V_max_quantile]) if config.is_quantile else None
        gated = g.gate_by_k(joined, config, thresholds, ks)
        report = g.gate_report(g.gate_summary(spark, ks, selection, gated), g.reason_counts(gated), config, thresholds)
        write_report(g.report_document(report, ks, config.is_quantile), f"{out_dir}/reports/{config.config_id}")
        return gated.where("is_ready").withColumn("config_id", F.lit(config.config_id))

    ready = side_by_side(run, configs)
    rows = reduce(DataFrame.union, ready)
    write_once(spark, f"{out_dir}/ready", lambda path: rows.repartition("config_id", "K").write.partitionBy("config_id", "K").parquet(path))
    return refused


def report_values(spark: SparkSession, out_dir: str, config_ids: list[str]) -> DataFrame:
    """config_id, path, text_value, number_value: the values of the report documents in ``out_dir``."""
    documents = read_documents(spark, {config: f"{out_dir}/reports/{config}" for config in config_ids})
    return document_values(documents).withColumnRenamed("document", "config_id")
