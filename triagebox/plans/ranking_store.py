"""Rankings kept from export to export, to see how the selections of the team change.

Each stored ranking has one short row for every current issue. It is written next to the earlier ones and never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagebox.operators.baseline import DEFAULT_KS, normalize_ks, rank_order, valid_condition
from triagebox.operators.ordering import ordered_index
from triagebox.plans.backlog import issue_identity
from triagebox.plans.current_jobs import current_rank_keys
from triagebox.sources.export import load_issue_export
from triagebox.sources.storage import attempt_path, completed_attempts

RANKING = "line_no bigint, issue_key string, rank bigint"


def rank_current_issues(export: DataFrame) -> DataFrame:
    """line_no, issue_key, rank: every issue's current line and its place in the baseline, NULL if it can't be ranked."""
    current = current_rank_keys(load_issue_export(export))
    rankable = F.col("_long") & valid_condition()
    keys = current.select("line_no", "issue_key", "priority_ordinal", "created_num", F.coalesce(~rankable, F.lit(True)).alias("_out"))
    placed = ordered_index(keys, [F.col("_out"), *rank_order()], "_pos")  # issues that can't be ranked come last
    return placed.select("line_no", "issue_key", F.when(~F.col("_out"), F.col("_pos") + 1).alias("rank"))


def store_ranking(spark: SparkSession, store: str, export: DataFrame) -> int:
    """Rank ``export`` into ``store`` and return the ranking's number, from 0."""
    number = max(completed_attempts(spark, store), default=-1) + 1
    rank_current_issues(export).write.parquet(attempt_path(store, number))
    return number


def selection_changes(spark: SparkSession, store: str, ks=DEFAULT_KS) -> DataFrame:
    """K, line_no, issue_key, old_rank, new_rank, change: how the top K differ between the last two stored rankings.

    One row for each issue that either ranking has among its first K; ranks beyond K are shown too. ``line_no`` is the issue's
    current line. With a single ranking every issue has entered.
    """
    ks = normalize_ks(ks)
    rankings = completed_attempts(spark, store)
    numbers = sorted(rankings)[-2:]
    new = spark.read.schema(RANKING).parquet(rankings[numbers[-1]])
    old = spark.read.schema(RANKING).parquet(rankings[numbers[0]]) if len(numbers) > 1 else new.limit(0)
    key, own_line = issue_identity()
    sides = new.withColumn("_new", F.lit(True)).union(old.withColumn("_new", F.lit(False))).withColumns({"_key": key, "_own": own_line})
    # Only issues selected in either ranking, at most twice the largest K, are followed into the other one.
    chosen = sides.where(F.col("rank") <= max(ks)).select(F.col("_key").alias("_k"), F.col("_own").alias("_o")).distinct()
    ours = sides.join(chosen, F.col("_key").eqNullSafe(F.col("_k")) & F.col("_own").eqNullSafe(F.col("_o")), "left_semi")
    is_new = F.col("_new")
    both = ours.groupBy("_key", "_own").agg(
        F.coalesce(F.max(F.when(is_new, F.col("line_no"))), F.max("line_no")).alias("line_no"),
        F.max(F.when(~is_new, F.col("rank"))).alias("old_rank"),
        F.max(F.when(is_new, F.col("rank"))).alias("new_rank"),
    )
    rows = both.withColumn("K", F.explode(F.array(*(F.lit(k).cast("bigint") for k in ks))))
    was, is_in = (F.coalesce(F.col(rank) <= F.col("K"), F.lit(False)) for rank in ("old_rank", "new_rank"))
    change = F.when(was & is_in, "stayed").when(is_in, "entered").otherwise("left")
    return rows.where(was | is_in).select("K", "line_no", F.col("_key").alias("issue_key"), "old_rank", "new_rank", change.alias("change"))
