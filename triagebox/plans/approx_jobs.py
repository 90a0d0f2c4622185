"""Approximate jobs for very large exports and score tables: one pass, bounded memory.

Each job states the error it guarantees; none of them drops or samples rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagebox.plans.stages import Stages
from triagebox.sources.configs import QUANTILE_RULE, all_gate_configs

# Size of the distinct-key sketch (HyperLogLog, 2^14 buckets): relative standard error
# about 1.04 / 2^7 = 0.8%, so estimates land well within 5% of the exact count. The
# sketches are mergeable, so per-partition or per-day sketches can be combined later.
DISTINCT_KEYS_LG_K = 14

# Frequent-items sketch size: its count error is at most about 3.5 / size of the row
# count, i.e. 0.035% of the rows at 10,000 tracked items (well within 0.1%).
FREQUENT_ITEMS_TRACKED = 10_000
# Projects returned: every project with 1% or more of the rows (at most 100 of them) and
# every project above 0.5% (at most 200) fit.
FREQUENT_ITEMS_RETURNED = 200

# Accuracy of percentile_approx: rank error at most 1/accuracy of the rows (0.01%).
PERCENTILE_ACCURACY = 10_000

TEXT_LENGTH_LEVELS = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distinct_issue_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    export = Stages(spark, tables_dir).export
    sketch = F.hll_sketch_agg("issue_key", DISTINCT_KEYS_LG_K)
    return export.agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("approx_unique_issue_keys"))


def approx_project_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated row counts of the most frequent projects from a mergeable frequent-items
    sketch: one pass, a fixed-size buffer per task, no shuffle of the rows."""
    export = Stages(spark, tables_dir).export.where(F.col("project").isNotNull())
    top = export.agg(
        F.expr(f"approx_top_k(project, {FREQUENT_ITEMS_RETURNED}, {FREQUENT_ITEMS_TRACKED})").alias("_top")
    )
    return top.select(F.explode("_top").alias("_t")).select(
        F.col("_t.item").alias("project"), F.col("_t.count").cast("bigint").alias("approx_n")
    )


def approx_text_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of text length from a mergeable quantile sketch; each value is a length
    present in the data and its rank is within 0.01% of the rows of the exact one."""
    processed = Stages(spark, tables_dir).processed_all
    levels = list(TEXT_LENGTH_LEVELS)
    row = processed.agg(F.percentile_approx("text_len", levels, PERCENTILE_ACCURACY).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in levels]).alias("p"), F.col("_q").alias("value"))
    return row.select(F.explode(pairs).alias("_x")).select(
        F.col("_x.p").cast("double").alias("p"), F.col("_x.value").cast("bigint").alias("value")
    )


def approx_gate_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """S_q and V_q of every complete quantile config from sketches, interpolated between neighbouring ranks."""
    stages = Stages(spark, tables_dir)
    configs = [c for c in all_gate_configs(stages.gate_configs) if c.rule == QUANTILE_RULE and c.problem() is None]
    schema = "config_id string, S_min_quantile double, V_max_quantile double, S_q double, V_q double"
    if not configs:
        return spark.createDataFrame([], schema)
    sizes = stages.score_sheet.agg(F.count("S").alias("S"), F.count("V").alias("V")).first()
    levels = {"S": [c.S_min_quantile for c in configs], "V": [c.V_max_quantile for c in configs]}

    def ranks(score: str) -> list[float]:
        """The levels at which the sketch gives the two values around each quantile."""
        n = max(1, sizes[score])
        below = [int((n - 1) * p) for p in levels[score]]
        return [(min(k, n - 1) + 0.5) / n for low in below for k in (low, low + 1)]

    row = stages.score_sheet.agg(*(F.percentile_approx(s, ranks(s), PERCENTILE_ACCURACY).alias(s) for s in levels))

    def quantile(score: str, i: int) -> Column:
        low, high = F.col(score)[2 * i], F.col(score)[2 * i + 1]
        return low + (high - low) * F.lit((max(1, sizes[score]) - 1) * levels[score][i] % 1.0)

    entries = [
        F.struct(
            F.lit(c.config_id).alias("config_id"),
            F.lit(c.S_min_quantile).cast("double").alias("S_min_quantile"),
            F.lit(c.V_max_quantile).cast("double").alias("V_max_quantile"),
            quantile("S", i).alias("S_q"),
            quantile("V", i).alias("V_q"),
        )
        for i, c in enumerate(configs)
    ]
    return row.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
