"""The readiness gate: mark each selected issue ready or deferred, with reasons.

The gate never re-ranks. A row's reasons depend only on its own scores and the rule, so
the gate is evaluated once on the largest selection and shared by every K.

* Any of C, S, V missing: exactly ``[missing_scores]``, under either rule.
* ``LOCKED_GATE_V1``: ``low_C`` (C < C_min), ``low_S`` (S < S_min), ``high_V`` (V > V_max).
* ``LOCKED_GATE_V2``: ``low_S_q`` (S < S_q), ``high_V_q`` (V > V_q); C must be present but
  its value is ignored. S_q and V_q are exact quantiles of the whole score table.

Comparisons are strict: a score equal to its threshold passes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagebox.operators.baseline import expand_ks, normalize_ks
from triagebox.operators.quantiles import exact_quantiles_by_column
from triagebox.operators.scores import any_score_missing
from triagebox.sources.configs import GateConfig

MISSING_SCORES = "missing_scores"
# Every reason the gate can give, in the order the rules list them.
GATE_REASONS = ("missing_scores", "low_C", "low_S", "high_V", "low_S_q", "high_V_q")


@dataclass(frozen=True)
class Thresholds:
    """Quantile thresholds of the V2 rule; None when the table has no values."""

    S_q: float | None
    V_q: float | None


def quantile_thresholds(scores: DataFrame, s_level: float, v_level: float) -> Thresholds:
    """Exact S_q and V_q over every row of the score table (selected or not, repeated or not)."""
    q = exact_quantiles_by_column(scores, {"S": [float(s_level)], "V": [float(v_level)]})
    return Thresholds(q["S"][float(s_level)], q["V"][float(v_level)])


def thresholds_for(cfg: GateConfig, scores: DataFrame) -> Thresholds | None:
    if not cfg.is_quantile:
        return None
    return quantile_thresholds(scores, cfg.S_min_quantile, cfg.V_max_quantile)


def _lit(value: float | None) -> Column:
    return F.lit(value).cast("double")


def gate_reasons(cfg: GateConfig, thresholds: Thresholds | None = None) -> Column:
    """``array<string>`` of reasons for a row with columns C, S, V (empty means ready)."""
    cfg = cfg.validated()
    if cfg.is_quantile:
        if thresholds is None:
            raise ValueError("the quantile rule needs thresholds")
        checks = [
            F.when(F.col("S") < _lit(thresholds.S_q), F.lit("low_S_q")),
            F.when(F.col("V") > _lit(thresholds.V_q), F.lit("high_V_q")),
        ]
    else:
        c_min, s_min, v_max = cfg.absolute_thresholds
        checks = [
            F.when(F.col("C") < _lit(c_min), F.lit("low_C")),
            F.when(F.col("S") < _lit(s_min), F.lit("low_S")),
            F.when(F.col("V") > _lit(v_max), F.lit("high_V")),
        ]
    return F.when(any_score_missing(), F.array(F.lit(MISSING_SCORES))).otherwise(F.array_compact(F.array(*checks)))


def apply_gate(joined: DataFrame, cfg: GateConfig, thresholds: Thresholds | None) -> DataFrame:
    """Add ``gate_reasons`` and ``is_ready`` to rows carrying C, S and V."""
    return joined.withColumn("gate_reasons", gate_reasons(cfg, thresholds)).withColumn(
        "is_ready", F.size("gate_reasons") == 0
    )


def ks_frame(spark: SparkSession, ks) -> DataFrame:
    """One row per requested K, so a K with an empty set still reports."""
    return spark.createDataFrame([(k,) for k in normalize_ks(ks)], "K bigint")


def per_k_sums(spark: SparkSession, ks, frames: list[DataFrame], columns: list[str]) -> DataFrame:
    """Sum ``columns`` per K over several frames (each with K and a subset of the columns),
    with a zero row for every requested K: one union and one small aggregation, no joins."""
    def widen(df: DataFrame) -> DataFrame:
        return df.select("K", *[(F.col(c) if c in df.columns else F.lit(0)).cast("bigint").alias(c) for c in columns])

    union = widen(ks_frame(spark, ks))
    for df in frames:
        union = union.unionByName(widen(df))
    return union.groupBy("K").agg(*[F.sum(c).cast("bigint").alias(c) for c in columns])


def deferred_rate(deferred: Column, baseline: Column) -> Column:
    return F.when(baseline == 0, F.lit(0.0)).otherwise(deferred.cast("double") / baseline.cast("double"))


def gate_summary(spark: SparkSession, ks, selection: DataFrame, gated_by_k: DataFrame) -> DataFrame:
    """Per K: baseline_count (before the score join), ready_count and deferred_count (after
    it) and deferred_rate = deferred / baseline, 0.0 for an empty set. Repeated score keys can
    push the rate above 1; that is reported as is."""
    ks = normalize_ks(ks)
    base = expand_ks(selection.select("rank_priority_only"), ks).select("K", F.lit(1).alias("baseline_count"))
    verdicts = gated_by_k.select(
        "K", F.col("is_ready").cast("int").alias("ready_count"), (~F.col("is_ready")).cast("int").alias("deferred_count")
    )
    sums = per_k_sums(spark, ks, [base, verdicts], ["baseline_count", "ready_count", "deferred_count"])
    return sums.withColumn("deferred_rate", deferred_rate(F.col("deferred_count"), F.col("baseline_count")))


def reason_counts(gated_by_k: DataFrame) -> DataFrame:
    """Per K and reason, deferred rows carrying it; a row with two reasons adds to both."""
    return (
        gated_by_k.where(~F.col("is_ready"))
        .select("K", F.explode("gate_reasons").alias("reason"))
        .groupBy("K", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def reason_sets(gated_by_k: DataFrame) -> DataFrame:
    """Per K, deferred rows per combination of reasons, joined with ',' in listed order."""
    return (
        gated_by_k.where(~F.col("is_ready"))
        .groupBy("K", F.array_join("gate_reasons", ",").alias("reason_set"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def gate_report(
    summary: DataFrame, counts: DataFrame, cfg: GateConfig, thresholds: Thresholds | None
) -> DataFrame:
    """One row per K: rule, V2 thresholds and levels (NULL under V1), counts, rate and a map
    of reason counts (empty when nothing is deferred)."""
    quant = cfg.is_quantile
    numbers = ["baseline_count", "ready_count", "deferred_count", "deferred_rate"]
    rows = summary.select("K", *numbers, F.lit(None).cast("string").alias("reason"), F.lit(None).cast("bigint").alias("n"))
    rows = rows.unionByName(counts.select("K", *[F.lit(None).alias(c) for c in numbers], "reason", "n"), allowMissingColumns=True)
    entries = F.collect_list(F.when(F.col("reason").isNotNull(), F.struct("reason", "n")))
    per_k = rows.groupBy("K").agg(
        *[F.max(c).alias(c) for c in numbers],
        F.map_from_entries(entries).cast("map<string,bigint>").alias("deferred_reason_counts"),
    )
    return per_k.select(
        "K",
        F.lit(cfg.effective_rule).alias("gate_rule"),
        _lit(thresholds.S_q if quant else None).alias("S_q"),
        _lit(thresholds.V_q if quant else None).alias("V_q"),
        _lit(cfg.S_min_quantile if quant else None).alias("S_min_quantile"),
        _lit(cfg.V_max_quantile if quant else None).alias("V_max_quantile"),
        *numbers,
        "deferred_reason_counts",
    )


def report_document(report: DataFrame, ks, quantile: bool) -> DataFrame:
    """The rows of ``gate_report`` as one nested row: the rule, under the quantile rule its thresholds, and a field for each K."""
    numbers = F.struct("K", "baseline_count", "ready_count", "deferred_count", "deferred_rate", "deferred_reason_counts")
    levels = F.struct("S_q", "V_q", "S_min_quantile", "V_max_quantile")
    return report.agg(
        F.first("gate_rule").alias("gate_rule"),
        *([F.first(levels).alias("thresholds")] if quantile else []),
        *(F.first(F.when(F.col("K") == k, numbers), ignorenulls=True).alias(str(k)) for k in normalize_ks(ks)),
    )


def gate_by_k(joined: DataFrame, cfg: GateConfig, thresholds: Thresholds | None, ks) -> DataFrame:
    """Gate the largest selection once, then copy each row into every K it belongs to."""
    return expand_ks(apply_gate(joined, cfg, thresholds), ks)
