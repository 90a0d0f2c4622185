"""Jobs over readiness scores: the score sheet, scorer outputs and their attachment to
top-K selections."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagebox.errors import SchemaError, ValidationError
from triagebox.functions.missing import null_if_missing
from triagebox.operators import audit
from triagebox.operators import scores as sc
from triagebox.operators.agreement import agreement
from triagebox.operators.baseline import DEFAULT_KS, expand_ks, normalize_ks, rank_top
from triagebox.operators.profile import null_profile
from triagebox.operators.scorers import apply_scorer, learn_scorer
from triagebox.plans.scorer_store import saved_scorers
from triagebox.plans.stages import Stages
from triagebox.sources.export import require_columns
from triagebox.sources.files import write_table
from triagebox.sources.runs import records_settings
from triagebox.sources.storage import saved_or_built
from triagebox.sources.score_sheet import REASON_COLUMNS
from triagebox.sources.scorers import SCORER_TABLES, read_scorer_output, resolve_score_column

DEFAULT_K = 500
# Constant grouping labels the scorers receive unless the caller gives others.
DEFAULT_SYSTEM_LABEL = "tracker"
DEFAULT_SOURCE_LABEL = "tracker_export"


@records_settings
def load_score_sheet(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The score sheet with C, S, V parsed by the number rule and missing tokens as NULL."""
    sheet = Stages(spark, tables_dir).score_sheet
    if out_dir:
        write_table(sheet, f"{out_dir}/score_sheet", order_by=["line_no"])
    return sheet


def null_profile_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_profile(Stages(spark, tables_dir).score_sheet, ("issue_key", "C", "S", "V"))


def score_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.score_ranges(Stages(spark, tables_dir).score_sheet)


def score_monotonicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each sheet score is monotonic in file order (a sign it is only a ranking)."""
    stats = audit.score_stats(Stages(spark, tables_dir).score_sheet, ["line_no"])
    return stats.select("score", "monotonic")


def _names_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def score_table_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per score-bearing table, the gate's required columns it lacks (schemas only)."""
    stages = Stages(spark, tables_dir)
    rows = []
    for name in (*SCORER_TABLES.values(), "score_sheet"):
        rows += [(name, col) for col in sc.missing_gate_columns(stages.table(name).columns)]
    return _names_frame(spark, rows, "table_name string, missing_column string")


def resolve_score_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which column of each scorer output holds its score (schemas only)."""
    stages = Stages(spark, tables_dir)
    rows = [(score, table, resolve_score_column(stages.table(table).columns, score)) for score, table in SCORER_TABLES.items()]
    return _names_frame(spark, rows, "score string, table_name string, column_name string")


def _selection(stages: Stages, k: int) -> DataFrame:
    return stages.top(k)


def attach_scores_left(spark: SparkSession, tables_dir: str, K: int = DEFAULT_K) -> DataFrame:
    """Top-K baseline rows left-joined to the sheet, unvalidated."""
    stages = Stages(spark, tables_dir)
    joined = sc.attach_scores(_selection(stages, K), stages.score_sheet, K)
    return joined.select("rank_priority_only", "issue_key", "score_line_no", "C", "S", "V")


def _duplicate_score_keys(stages: Stages, K: int) -> DataFrame:
    sel = sc.repeated_keys(_selection(stages, K)).select(F.lit("selection").alias("side"), "issue_key", "n")
    sheet = sc.repeated_keys(stages.score_sheet).select(F.lit("scores").alias("side"), "issue_key", "n")
    return sel.unionByName(sheet)


def duplicate_score_keys(spark: SparkSession, tables_dir: str, K: int = DEFAULT_K) -> DataFrame:
    """Keys repeated in the selection or anywhere in the sheet; empty means a strict join may run."""
    return _duplicate_score_keys(Stages(spark, tables_dir), K)


@records_settings
def attach_scores_strict(spark: SparkSession, tables_dir: str, K: int = DEFAULT_K, out_dir: str | None = None) -> DataFrame:
    """Attach the sheet to the top-K selection, insisting on a one-to-one, complete join."""
    stages = Stages(spark, tables_dir)
    repeated = _duplicate_score_keys(stages, K).orderBy("side", "issue_key").collect()
    joined = sc.attach_scores(_selection(stages, K), stages.score_sheet, K, REASON_COLUMNS)
    incomplete = joined.where(sc.any_score_missing()).select("rank_priority_only", "issue_key").distinct()
    incomplete = [r["issue_key"] for r in incomplete.orderBy("rank_priority_only").collect()]
    faults = []
    if repeated:
        faults.append("repeated keys: " + ", ".join(f"{r['side']}:{r['issue_key']}x{r['n']}" for r in repeated))
    if incomplete:
        faults.append(f"{len(incomplete)} selected issues lack a C, S or V score: {incomplete}")
    if faults:
        raise ValidationError("strict score join refused, " + "; ".join(faults))
    annotated = sc.strict_annotation(joined, F.lit(f"baseline_topk_{int(K)}"))
    if out_dir:
        write_table(annotated, f"{out_dir}/annotated_topk_{int(K)}", order_by=["rank_priority_only"])
    return annotated


def missing_scores_examples(spark: SparkSession, tables_dir: str, K: int = DEFAULT_K) -> DataFrame:
    """Every joined top-K row lacking C, S or V, with which of them are missing."""
    stages = Stages(spark, tables_dir)
    joined = sc.attach_scores(_selection(stages, K), stages.score_sheet, K)
    return joined.where(sc.any_score_missing()).select(
        "rank_priority_only",
        "issue_key",
        "score_line_no",
        F.col("C").isNull().alias("missing_c"),
        F.col("S").isNull().alias("missing_s"),
        F.col("V").isNull().alias("missing_v"),
    )


def score_coverage_by_k(spark: SparkSession, tables_dir: str, ks=DEFAULT_KS) -> DataFrame:
    """Per K: joined rows, fully scored, unmatched and partially scored rows."""
    ks = normalize_ks(ks)
    stages = Stages(spark, tables_dir)
    joined = expand_ks(sc.attach_scores(_selection(stages, max(ks)), stages.score_sheet, max(ks)), ks)
    return joined.groupBy("K").agg(
        F.count(F.lit(1)).alias("joined_rows"),
        F.count_if(~sc.any_score_missing()).alias("fully_scored"),
        F.count_if(F.col("score_line_no").isNull()).alias("unmatched"),
        F.count_if(F.col("score_line_no").isNotNull() & sc.any_score_missing()).alias("partial"),
    )


def _scorer_tables(stages: Stages) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(stages.table(SCORER_TABLES[s]) for s in ("C", "S", "V"))


@records_settings
def merge_scorer_outputs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The merged score table: the three scorer outputs inner-joined on req_id.

    With ``out_dir`` each scorer's resolved, parsed output is saved once and reused on a
    restart, and the merged table is written.
    """
    stages = Stages(spark, tables_dir)
    c_raw, s_raw, v_raw = _scorer_tables(stages)
    if out_dir:
        c_raw, s_raw, v_raw = (
            saved_or_built(spark, f"{out_dir}/scorer_{s}", lambda raw=raw: raw)
            for s, raw in zip(("C", "S", "V"), (c_raw, s_raw, v_raw))
        )
    merged = sc.merge_scorer_outputs(c_raw, s_raw, v_raw)
    if out_dir:
        write_table(merged, f"{out_dir}/scores", order_by=["c_line_no", "s_line_no", "v_line_no"])
    return merged


def scorer_key_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorer keys the merge will drop: missing from a scorer output or from the export."""
    stages = Stages(spark, tables_dir)
    return sc.scorer_key_reconciliation(*_scorer_tables(stages), stages.export)


def scorer_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the automatic scorers agree with the hand-kept sheet, per score."""
    stages = Stages(spark, tables_dir)

    def long(df: DataFrame, score: str, key: str, line: str) -> DataFrame:
        return df.select(F.lit(score).alias("score"), null_if_missing(F.col(key)).alias("key"), F.col(line).alias("line_no"), F.col(score).alias("value"))

    outputs = [long(read_scorer_output(stages.table(table), score, "line"), score, "key", "line") for score, table in SCORER_TABLES.items()]
    sheet = [long(stages.score_sheet, score, "issue_key", "line_no") for score in SCORER_TABLES]
    return agreement(reduce(DataFrame.unionByName, outputs), reduce(DataFrame.unionByName, sheet), tuple(SCORER_TABLES))


@records_settings
def combine_score_sources(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One score row per issue from the hand-kept sheet and, where it has none, the automatic scorers."""
    stages = Stages(spark, tables_dir)
    combined = sc.combine_sources(stages.score_sheet, dict(zip(SCORER_TABLES, _scorer_tables(stages))))
    if out_dir:
        write_table(combined, f"{out_dir}/combined_scores", order_by=["issue_key"])
    return combined


def audit_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls, range and monotonicity of each merged score; fails only on missing columns."""
    merged = merge_scorer_outputs(spark, tables_dir)
    require_columns(merged, sc.GATE_SCORE_COLUMNS, "merged score table")
    return audit.score_stats(merged, ["c_line_no", "s_line_no", "v_line_no"])


@records_settings
def prepare_scoring_input(
    spark: SparkSession,
    tables_dir: str,
    K: int = DEFAULT_K,
    system_label: str = DEFAULT_SYSTEM_LABEL,
    source_label: str = DEFAULT_SOURCE_LABEL,
    out_dir: str | None = None,
) -> DataFrame:
    """The top-K selection with the scorers' grouping columns added."""
    prepared = sc.prepare_scoring_input(_selection(Stages(spark, tables_dir), K), system_label, source_label)
    if out_dir:
        write_table(prepared, f"{out_dir}/scoring_input", order_by=["rank_priority_only"])
    return prepared


def distinct_scoring_classes(spark: SparkSession, tables_dir: str, K: int = DEFAULT_K) -> DataFrame:
    prepared = prepare_scoring_input(spark, tables_dir, K)
    return prepared.agg(F.count_distinct("class").alias("n_classes"))


def scoring_preflight(spark: SparkSession, tables_dir: str, prepared: DataFrame | None = None) -> DataFrame:
    """(scorer, missing_column) for each column a scorer needs that the input lacks.

    Only column names are compared: the prepared input's plan is built but never run.
    """
    if prepared is None:
        stages = Stages(spark, tables_dir)
        lazy_selection = rank_top(stages.valid, DEFAULT_K, stages.export_partitions)
        prepared = sc.prepare_scoring_input(lazy_selection, DEFAULT_SYSTEM_LABEL, DEFAULT_SOURCE_LABEL)
    return _names_frame(spark, sc.missing_scorer_columns(prepared.columns), "scorer string, missing_column string")


def learned_scorer(rated: DataFrame, score: str, name: str) -> Callable[[DataFrame], DataFrame]:
    """A scorer learned from rated issues; its output names the score ``name``."""
    return lambda prepared: apply_scorer(learn_scorer(rated, score), prepared, name)


def _learned_scores(spark: SparkSession, tables_dir: str, K: int, score: str, name: str) -> DataFrame:
    prepared = prepare_scoring_input(spark, tables_dir, K).select("line_no", "req_id", "system", "class", "text")
    return saved_scorers(spark, tables_dir).score_new(prepared).select("line_no", "req_id", "system", "class", F.col(score).alias(name))


def score_criticality(spark: SparkSession, tables_dir: str, K: int = DEFAULT_K) -> DataFrame:
    """A criticality score for each of the top-K issues, learned from ``rated_issues`` once and then reused."""
    return _learned_scores(spark, tables_dir, K, "C", "criticality")


def score_specificity(spark: SparkSession, tables_dir: str, K: int = DEFAULT_K) -> DataFrame:
    """A specificity score for each of the top-K issues, from the same saved models."""
    return _learned_scores(spark, tables_dir, K, "S", "specificity")


def score_volatility(spark: SparkSession, tables_dir: str, K: int = DEFAULT_K) -> DataFrame:
    """A volatility score for each of the top-K issues, from the same saved models."""
    return _learned_scores(spark, tables_dir, K, "V", "volatility")


def stored_output_scorer(stored: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A scorer that looks up outputs a scoring service already produced, for the prepared
    issues only (a semi-join on req_id)."""
    def score(prepared: DataFrame) -> DataFrame:
        keys = prepared.select(F.col("req_id").alias("_req"))
        return stored.join(keys, stored["req_id"].eqNullSafe(keys["_req"]), "left_semi")

    return score


def run_readiness_scoring(
    spark: SparkSession,
    tables_dir: str,
    scorers: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
    K: int = DEFAULT_K,
    cache_dir: str | None = None,
) -> DataFrame:
    """Run the three scorers on the prepared top-K input and merge their outputs.

    ``scorers`` maps ``criticality``, ``specificity`` and ``volatility`` to table-to-table
    functions, such as ``learned_scorer`` gives; by default they replay the stored scorer outputs. The run stops before
    scoring when the preflight finds a missing column. With ``cache_dir`` a scorer whose
    output was saved completely by an earlier run is not run again.
    """
    stages = Stages(spark, tables_dir)
    prepared = prepare_scoring_input(spark, tables_dir, K)
    missing = sc.missing_scorer_columns(prepared.columns)
    if missing:
        raise SchemaError(f"scoring input lacks required columns: {missing}")
    if scorers is None:
        c_raw, s_raw, v_raw = _scorer_tables(stages)
        scorers = {
            "criticality": stored_output_scorer(c_raw),
            "specificity": stored_output_scorer(s_raw),
            "volatility": stored_output_scorer(v_raw),
        }
    outputs = {}
    for name in ("criticality", "specificity", "volatility"):
        run = scorers[name]
        if cache_dir:
            outputs[name] = saved_or_built(spark, f"{cache_dir}/{name}", lambda run=run: run(prepared))
        else:
            outputs[name] = run(prepared)
    return sc.merge_scorer_outputs(outputs["criticality"], outputs["specificity"], outputs["volatility"])
