"""How far two sets of scores for the same issues agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagebox.operators.ordering import ordered_index
from triagebox.session import checkpoint_root


def is_finite(value: Column) -> Column:
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def score_pairs(automatic: DataFrame, manual: DataFrame) -> DataFrame:
    """score, key, a, m: the scores of keys that both sides hold.

    Both sides have columns score, key, line_no and value. Rows without a key or a finite value are
    ignored, and a repeated key counts with its last line.
    """
    sides = automatic.withColumn("side", F.lit("a")).unionByName(manual.withColumn("side", F.lit("m")))
    last = {side: F.max_by(F.when(F.col("side") == side, F.col("value")), F.when(F.col("side") == side, F.col("line_no"))) for side in "am"}
    usable = sides.where(F.col("key").isNotNull() & is_finite(F.col("value")))
    both = usable.groupBy("score", "key").agg(*(value.alias(side) for side, value in last.items()))
    return both.where("a IS NOT NULL AND m IS NOT NULL")


def with_mean_rank(pairs: DataFrame, value: str) -> DataFrame:
    """Add ``rank_<value>``: the row's place by value within its score, equal values sharing their mean
    place. Places start at a number of each score's own, which no correlation depends on."""
    placed = ordered_index(pairs.select("score", value, "key"), [F.col("score"), F.col(value), F.col("key")], "_place")
    shared = placed.groupBy("score", value).agg(F.avg("_place").alias(f"rank_{value}"))
    return pairs.join(shared, ["score", value])


def agreement(automatic: DataFrame, manual: DataFrame, scores: tuple[str, ...]) -> DataFrame:
    """Per score: pairs, mean difference, mean absolute difference and rank correlation.

    The correlation is NULL for fewer than two pairs or a side that never varies; without pairs the
    means are NULL too.
    """
    checkpoint_root(automatic.sparkSession)
    pairs = score_pairs(automatic, manual).checkpoint(eager=True)
    ranked = with_mean_rank(with_mean_rank(pairs, "a"), "m")
    spread = F.stddev_pop("rank_a") * F.stddev_pop("rank_m")
    found = ranked.groupBy("score").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.col("a") - F.col("m")).alias("mean_diff"),
        F.avg(F.abs(F.col("a") - F.col("m"))).alias("mean_abs_diff"),
        F.try_divide(F.covar_pop("rank_a", "rank_m"), spread).alias("rank_corr"),
    )
    every = automatic.sparkSession.createDataFrame([(score,) for score in scores], "score string")
    return every.join(found, "score", "left").withColumn("n_pairs", F.coalesce("n_pairs", F.lit(0)))
