"""Readiness-gate jobs: thresholds, verdicts per top-K selection, summaries and reports.

Every job gates the largest selection once and shares the verdicts with the smaller Ks.
The gate config is fetched and validated before any data is read, so an unknown rule or
an incomplete quantile config fails the job up front.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagebox.errors import ConfigError
from triagebox.functions.numbers import parse_number
from triagebox.operators import gate as g
from triagebox.operators.agreement import is_finite
from triagebox.operators.baseline import DEFAULT_KS, expand_ks, normalize_ks, rank_within_groups
from triagebox.operators.quantiles import exact_quantiles_by_column, grouped_median
from triagebox.operators.scores import attach_scores
from triagebox.plans.baseline_jobs import rank_baseline_quarantined
from triagebox.plans.score_jobs import merge_scorer_outputs
from triagebox.plans.stages import Stages
from triagebox.plans.text_jobs import build_text
from triagebox.session import checkpoint_root
from triagebox.sources.configs import QUANTILE_RULE, GateConfig, all_gate_configs
from triagebox.sources.files import write_report, write_sets
from triagebox.sources.runs import records_settings

DEFAULT_CONFIG = "q_decile"
DEFAULT_ABSOLUTE_CONFIG = "abs_strict"
DEFAULT_K = 500

GATED_COLUMNS = ("K", "rank_priority_only", "issue_key", "score_line_no", "C", "S", "V", "gate_reasons", "is_ready")


@dataclass
class GateRun:
    """The pieces of one gate run, all lazy except the config and thresholds."""

    stages: Stages
    cfg: GateConfig
    ks: list[int]
    selection: DataFrame
    thresholds: g.Thresholds | None
    gated: DataFrame  # gated rows of the largest selection, one copy per K


def gate_run(
    spark: SparkSession,
    tables_dir: str,
    config_id: str = DEFAULT_CONFIG,
    ks=DEFAULT_KS,
    scores: DataFrame | None = None,
    stages: Stages | None = None,
    selection: DataFrame | None = None,
) -> GateRun:
    """Validate the config, fix the thresholds and plan the gated rows of every K.

    ``selection`` holds at least the baseline rows of the largest K; by default they are ranked from the export.
    """
    stages = stages or Stages(spark, tables_dir)
    cfg = stages.config(config_id)  # validates before any work
    ks = normalize_ks(ks)
    scores = stages.score_sheet if scores is None else scores
    selection = stages.top(max(ks)) if selection is None else selection.where(F.col("rank_priority_only") <= max(ks))
    thresholds = g.thresholds_for(cfg, scores)
    joined = attach_scores(selection, scores, max(ks))
    return GateRun(stages, cfg, ks, selection, thresholds, g.gate_by_k(joined, cfg, thresholds, ks))


def gate_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """S_q and V_q of every complete LOCKED_GATE_V2 config, over the whole score sheet."""
    stages = Stages(spark, tables_dir)
    configs = [c for c in all_gate_configs(stages.gate_configs) if c.rule == QUANTILE_RULE and c.problem() is None]
    q = exact_quantiles_by_column(
        stages.score_sheet,
        {"S": sorted({c.S_min_quantile for c in configs}), "V": sorted({c.V_max_quantile for c in configs})},
    )
    s_q, v_q = q["S"], q["V"]
    rows = [(c.config_id, c.S_min_quantile, c.V_max_quantile, s_q[c.S_min_quantile], v_q[c.V_max_quantile]) for c in configs]
    return spark.createDataFrame(
        rows, "config_id string, S_min_quantile double, V_max_quantile double, S_q double, V_q double"
    )


@records_settings
def apply_readiness_gate(
    spark: SparkSession,
    tables_dir: str,
    config_id: str = DEFAULT_CONFIG,
    ks=DEFAULT_KS,
    out_dir: str | None = None,
) -> DataFrame:
    """Every top-K row marked ready or deferred with its reasons, in baseline order."""
    run = gate_run(spark, tables_dir, config_id, ks)
    gated = run.gated.select(*GATED_COLUMNS)
    if out_dir:
        write_gate_outputs(spark, run, out_dir)
    return gated


def _ready_rows(run: GateRun) -> DataFrame:
    return run.gated.where(F.col("is_ready"))


def write_gate_outputs(spark: SparkSession, run: GateRun, out_dir: str) -> None:
    write_sets(_ready_rows(run), f"{out_dir}/ready", order_by=["rank_priority_only", "score_line_no"], sets=run.ks)
    _write_reports(_report(spark, run), run, out_dir)


def _write_reports(report: DataFrame, run: GateRun, out_dir: str) -> None:
    write_sets(report, f"{out_dir}/gate_report_per_k", fmt="json")
    write_report(g.report_document(report, run.ks, run.cfg.is_quantile), f"{out_dir}/gate_report_all")


def _summary(spark: SparkSession, run: GateRun) -> DataFrame:
    return g.gate_summary(spark, run.ks, run.selection, run.gated)


def _report(spark: SparkSession, run: GateRun) -> DataFrame:
    return g.gate_report(_summary(spark, run), g.reason_counts(run.gated), run.cfg, run.thresholds)


def _single_k_gate(spark, tables_dir, config_id, K, rule: str) -> DataFrame:
    stages = Stages(spark, tables_dir)
    cfg = stages.config(config_id)
    if cfg.effective_rule != rule:
        raise ConfigError(f"config {config_id!r} uses rule {cfg.effective_rule!r}, this job applies {rule}")
    run = gate_run(spark, tables_dir, config_id, [K], stages=stages)
    return run.gated.select("rank_priority_only", "issue_key", "score_line_no", "gate_reasons", "is_ready")


def gate_absolute_rule(
    spark: SparkSession, tables_dir: str, K: int = DEFAULT_K, config_id: str = DEFAULT_ABSOLUTE_CONFIG
) -> DataFrame:
    """The absolute-threshold gate (LOCKED_GATE_V1) on the top-K rows with attached scores."""
    return _single_k_gate(spark, tables_dir, config_id, K, "LOCKED_GATE_V1")


def gate_quantile_rule(
    spark: SparkSession, tables_dir: str, K: int = DEFAULT_K, config_id: str = DEFAULT_CONFIG
) -> DataFrame:
    """The quantile gate (LOCKED_GATE_V2) on the top-K rows with attached scores."""
    return _single_k_gate(spark, tables_dir, config_id, K, QUANTILE_RULE)


@records_settings
def deferred_issues(
    spark: SparkSession, tables_dir: str, config_id: str = DEFAULT_CONFIG, ks=DEFAULT_KS, out_dir: str | None = None
) -> DataFrame:
    """The deferred rows of each K with their reasons; nothing is backfilled."""
    run = gate_run(spark, tables_dir, config_id, ks)
    deferred = run.gated.where(~F.col("is_ready")).select(*GATED_COLUMNS)
    if out_dir:
        write_sets(deferred, f"{out_dir}/deferred", order_by=["rank_priority_only", "score_line_no"], sets=run.ks)
    return deferred


@records_settings
def ready_issues(
    spark: SparkSession, tables_dir: str, config_id: str = DEFAULT_CONFIG, ks=DEFAULT_KS, out_dir: str | None = None
) -> DataFrame:
    """The ready rows of each K with their baseline fields and scores."""
    run = gate_run(spark, tables_dir, config_id, ks)
    ready = _ready_rows(run).select(
        "K",
        "rank_priority_only",
        "line_no",
        "issue_key",
        "project",
        "created_ts",
        "updated_ts",
        "issue_type",
        "status",
        "priority",
        "priority_ordinal",
        "text_len",
        "text",
        "score_line_no",
        "C",
        "S",
        "V",
        "gate_reasons",
        "is_ready",
    )
    if out_dir:
        write_sets(ready, f"{out_dir}/ready", order_by=["rank_priority_only", "score_line_no"], sets=run.ks)
    return ready


def gate_summary(spark: SparkSession, tables_dir: str, config_id: str = DEFAULT_CONFIG, ks=DEFAULT_KS) -> DataFrame:
    return _summary(spark, gate_run(spark, tables_dir, config_id, ks))


def gate_reason_counts(spark: SparkSession, tables_dir: str, config_id: str = DEFAULT_CONFIG, ks=DEFAULT_KS) -> DataFrame:
    return g.reason_counts(gate_run(spark, tables_dir, config_id, ks).gated)


def deferral_reason_sets(spark: SparkSession, tables_dir: str, config_id: str = DEFAULT_CONFIG, ks=DEFAULT_KS) -> DataFrame:
    return g.reason_sets(gate_run(spark, tables_dir, config_id, ks).gated)


@records_settings
def gate_report(
    spark: SparkSession, tables_dir: str, config_id: str = DEFAULT_CONFIG, ks=DEFAULT_KS, out_dir: str | None = None
) -> DataFrame:
    """The combined report: rule, thresholds, and per K the counts, rate and reason counts."""
    run = gate_run(spark, tables_dir, config_id, ks)
    report = _report(spark, run)
    if out_dir:
        _write_reports(report, run, out_dir)
    return report


def ready_issues_by_project(spark: SparkSession, tables_dir: str, config_id: str = DEFAULT_CONFIG, ks=DEFAULT_KS) -> DataFrame:
    run = gate_run(spark, tables_dir, config_id, ks)
    return run.gated.groupBy("K", "project").agg(
        F.count_if(F.col("is_ready")).alias("ready_count"),
        F.count_if(~F.col("is_ready")).alias("deferred_count"),
    )


def gate_outcomes(spark: SparkSession, tables_dir: str, config_id: str = DEFAULT_CONFIG) -> DataFrame:
    """What became of the issues the gate would find ready, deferred or unscored, over the whole baseline.

    Per verdict and status: gated rows, those with both times known, and the median time from
    creation to last update. Every valid row is gated, so no rank is worked out.
    """
    stages = Stages(spark, tables_dir)
    cfg = stages.config(config_id)
    issues = stages.valid.select("line_no", "issue_key", "status", "created_num", parse_number(F.col("updated_ts")).alias("updated_num"))
    gated = g.apply_gate(attach_scores(issues, stages.score_sheet, None), cfg, g.thresholds_for(cfg, stages.score_sheet))
    unscored = F.array_contains("gate_reasons", g.MISSING_SCORES)
    verdict = F.when(F.col("is_ready"), "ready").when(unscored, "unscored").otherwise("deferred")
    dated = is_finite(F.col("created_num")) & is_finite(F.col("updated_num"))
    span = F.when(dated, F.col("updated_num") - F.col("created_num"))
    checkpoint_root(spark)
    rows = gated.select(verdict.alias("verdict"), "status", span.alias("span"), "line_no", "score_line_no").checkpoint(eager=True)
    middle = grouped_median(rows, ["verdict", "status"], "span", ["line_no", "score_line_no"])
    counts = rows.groupBy("verdict", "status").agg(F.count(F.lit(1)).alias("n"), F.count("span").alias("n_dated"))
    same = (counts["verdict"] == middle["verdict"]) & counts["status"].eqNullSafe(middle["status"])
    return counts.join(middle, same, "left").select(counts["verdict"], counts["status"], counts["n"], "n_dated", F.col("median").alias("p50_span"))


def _verdict(cfg: GateConfig, thresholds) -> F.Column:
    return F.size(g.gate_reasons(cfg, thresholds)) == 0


def gate_rule_comparison(
    spark: SparkSession,
    tables_dir: str,
    config_a: str = DEFAULT_ABSOLUTE_CONFIG,
    config_b: str = DEFAULT_CONFIG,
    ks=DEFAULT_KS,
) -> DataFrame:
    """Per K, how many joined rows each of two configs finds ready: both, only one, neither."""
    stages = Stages(spark, tables_dir)
    cfg_a, cfg_b = stages.config(config_a), stages.config(config_b)
    ks = normalize_ks(ks)
    sheet = stages.score_sheet
    joined = attach_scores(stages.top(max(ks)), sheet, max(ks))
    both = joined.withColumn("_a", _verdict(cfg_a, g.thresholds_for(cfg_a, sheet))).withColumn(
        "_b", _verdict(cfg_b, g.thresholds_for(cfg_b, sheet))
    )
    cases = expand_ks(both, ks).select(
        "K",
        (F.col("_a") & F.col("_b")).cast("int").alias("both_ready"),
        (F.col("_a") & ~F.col("_b")).cast("int").alias("only_a_ready"),
        (~F.col("_a") & F.col("_b")).cast("int").alias("only_b_ready"),
        (~F.col("_a") & ~F.col("_b")).cast("int").alias("neither_ready"),
    )
    return g.per_k_sums(spark, ks, [cases], ["both_ready", "only_a_ready", "only_b_ready", "neither_ready"])


SWEEP_SCHEMA = (
    "config_id string, K bigint, status string, baseline_count bigint, ready_count bigint, "
    "deferred_count bigint, deferred_rate double"
)


def gate_config_sweep(spark: SparkSession, tables_dir: str, ks=DEFAULT_KS) -> DataFrame:
    """Every stored gate config at once: one verdict column per usable config on one joined
    selection, summed per K in a single pass; refused configs report status 'rejected'.

    Config tables are small and do not grow with the data (``all_gate_configs`` checks it),
    so one column per config keeps the whole sweep to one scan of the sheet.
    """
    stages = Stages(spark, tables_dir)
    configs = all_gate_configs(stages.gate_configs)
    if not configs:
        return spark.createDataFrame([], SWEEP_SCHEMA)
    ks = normalize_ks(ks)
    sheet = stages.score_sheet
    usable = [c for c in configs if c.problem() is None]
    levels = {
        "S": sorted({c.S_min_quantile for c in usable if c.is_quantile}),
        "V": sorted({c.V_max_quantile for c in usable if c.is_quantile}),
    }
    q = exact_quantiles_by_column(sheet, levels)

    def thresholds(c: GateConfig):
        return g.Thresholds(q["S"][c.S_min_quantile], q["V"][c.V_max_quantile]) if c.is_quantile else None

    selection = stages.top(max(ks))
    joined = attach_scores(selection, sheet, max(ks))
    verdicts = expand_ks(
        joined.select("rank_priority_only", *[_verdict(c, thresholds(c)).alias(f"_r{i}") for i, c in enumerate(usable)]),
        ks,
    )
    counted = verdicts.select(
        "K",
        *[F.col(f"_r{i}").cast("int").alias(f"_ready{i}") for i in range(len(usable))],
        *[(~F.col(f"_r{i}")).cast("int").alias(f"_def{i}") for i in range(len(usable))],
    )
    base = expand_ks(selection.select("rank_priority_only"), ks).select("K", F.lit(1).alias("_base"))
    columns = ["_base", *[f"_ready{i}" for i in range(len(usable))], *[f"_def{i}" for i in range(len(usable))]]
    sums = g.per_k_sums(spark, ks, [base, counted], columns)

    def entry(c: GateConfig):
        if c in usable:
            i = usable.index(c)
            base_n, ready_n, def_n = F.col("_base"), F.col(f"_ready{i}"), F.col(f"_def{i}")
            status, rate = F.lit("ok"), g.deferred_rate(def_n, base_n)
        else:
            base_n = ready_n = def_n = F.lit(None).cast("bigint")
            status, rate = F.lit("rejected"), F.lit(None).cast("double")
        return F.struct(
            F.lit(c.config_id).alias("config_id"),
            status.alias("status"),
            base_n.alias("baseline_count"),
            ready_n.alias("ready_count"),
            def_n.alias("deferred_count"),
            rate.alias("deferred_rate"),
        )

    rows = sums.select("K", F.explode(F.array(*[entry(c) for c in configs])).alias("_e"))
    return rows.select(
        "_e.config_id", "K", "_e.status", "_e.baseline_count", "_e.ready_count", "_e.deferred_count", "_e.deferred_rate"
    )


def triage_per_project(spark: SparkSession, tables_dir: str, config_id: str = DEFAULT_CONFIG, ks=DEFAULT_KS) -> DataFrame:
    """Rank each project's backlog on its own and gate its top K; thresholds stay global.

    The per-project selection (at most the largest K rows per project) is saved once and
    counted; when that count is within the broadcast bound the selection is broadcast and
    the sheet streamed past it, otherwise both sides are shuffled.
    """
    stages = Stages(spark, tables_dir)
    cfg = stages.config(config_id)
    ks = normalize_ks(ks)
    sheet = stages.score_sheet
    thresholds = g.thresholds_for(cfg, sheet)
    checkpoint_root(spark)
    selection = (
        rank_within_groups(stages.valid, "project", max(ks), "group_rank", stages.export_partitions)
        .select("project", "group_rank", "issue_key")
        .checkpoint(eager=True)
    )
    joined = attach_scores(selection, sheet, selection.count())
    gated = g.apply_gate(joined, cfg, thresholds)
    base_rows = expand_ks(selection, ks, "group_rank").select(
        "project", "K", F.lit(1).alias("_b"), F.lit(0).alias("_r"), F.lit(0).alias("_d")
    )
    verdict_rows = expand_ks(gated, ks, "group_rank").select(
        "project", "K", F.lit(0).alias("_b"),
        F.col("is_ready").cast("int").alias("_r"), (~F.col("is_ready")).cast("int").alias("_d"),
    )
    return base_rows.unionByName(verdict_rows).groupBy("project", "K").agg(
        F.sum("_b").cast("bigint").alias("baseline_count"),
        F.sum("_r").cast("bigint").alias("ready_count"),
        F.sum("_d").cast("bigint").alias("deferred_count"),
    )


@records_settings
def readiness_triage(
    spark: SparkSession,
    tables_dir: str,
    config_id: str = DEFAULT_CONFIG,
    ks=DEFAULT_KS,
    min_len: int = 30,
    out_dir: str | None = None,
) -> DataFrame:
    """End to end: export and scorer outputs to ready/deferred counts per K.

    With ``out_dir`` it writes every stage: processed text, baseline and quarantine, merged
    scores, ready rows per K, and per-K and combined gate reports.
    """
    stages = Stages(spark, tables_dir, min_len)
    stages.config(config_id)
    merged = merge_scorer_outputs(spark, tables_dir, out_dir=out_dir)
    # The merged table feeds both the thresholds and the gate join: read it back from where
    # it was written, or save it once, rather than joining the scorer outputs twice.
    if out_dir:
        merged = spark.read.parquet(f"{out_dir}/scores")
    else:
        checkpoint_root(spark)
        merged = merged.checkpoint(eager=True)
    scores = merged.select(F.col("issue_key"), F.col("c_line_no").alias("line_no"), "C", "S", "V")
    run = gate_run(spark, tables_dir, config_id, ks, scores=scores, stages=stages)
    if out_dir:
        build_text(spark, tables_dir, min_len, out_dir=out_dir)
        rank_baseline_quarantined(spark, tables_dir, min_len=min_len, out_dir=out_dir)
        write_gate_outputs(spark, run, out_dir)
    return _summary(spark, run)
