"""Learned scorers kept between runs, tied to the ratings they learned from.

A store holds a folder for each state of the rated issues. While the ratings are unchanged, later runs score with the saved
models and learn nothing. A run that breaks off while learning leaves an unfinished attempt, which is never used.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagebox.operators.fold_scorers import FOLDS, SCORES, STEPS, Scorers, learn_scorers
from triagebox.operators.scorers import RIDGE, WORD_BUCKETS
from triagebox.plans.stages import Stages
from triagebox.session import checkpoint_root, side_by_side
from triagebox.sources.files import write_table
from triagebox.sources.runs import input_state, records_settings
from triagebox.sources.storage import attempt_path, completed_attempts
from triagebox.sources.tables import read_table, table_path


def saved_scorers(spark: SparkSession, tables_dir: str, store: str | None = None) -> Scorers:
    """The scorers of the ratings in ``tables_dir``: read from ``store``, or learned and saved there.

    By default the store lies under the checkpoint root, so that all jobs of a cluster share it.
    """
    path = table_path(tables_dir, "rated_issues")
    learning = {"folds": FOLDS, "steps": STEPS, "ridge": RIDGE, "buckets": WORD_BUCKETS}  # models of other settings don't fit
    state = hashlib.sha256(f"{path} {input_state(spark, path)} {learning}".encode()).hexdigest()[:16]
    base = f"{(store or checkpoint_root(spark) + '/scorers').rstrip('/')}/ratings={state}"
    found = completed_attempts(spark, base).get(0)
    if found is None:
        found, rated = attempt_path(base, 0), read_table(spark, tables_dir, "rated_issues")
        models = learn_scorers(rated)
        side_by_side(lambda number: models[number].save(f"{found}/model={number}"), range(len(models)))
        spark.range(1).write.mode("append").parquet(found)  # its success mark says that every model is saved
    return Scorers(lambda number: PipelineModel.load(f"{found}/model={number}"))


@records_settings
def score_backlog(spark: SparkSession, tables_dir: str, store: str | None = None, out_dir: str | None = None) -> DataFrame:
    """C, S and V of every exported and every rated issue, learned from the ratings.

    A rated issue is judged by scorers that know no rating of it. With ``out_dir`` the export's scores are written
    as a table the gate can read.
    """
    scorers = saved_scorers(spark, tables_dir, store)
    export = Stages(spark, tables_dir).export.select("line_no", "issue_key", F.col("issue_type").alias("class"), F.col("summary").alias("text"))
    rated = read_table(spark, tables_dir, "rated_issues").select("line_no", "req_id", "class", "text")
    scored = scorers.score_new(export)
    if out_dir:
        write_table(scored.select("line_no", "issue_key", *SCORES), f"{out_dir}/backlog_scores", order_by=["line_no"])
    columns = ["origin", "line_no", *SCORES]
    known = scorers.score_rated(rated)
    return scored.withColumn("origin", F.lit("export")).select(*columns).union(known.withColumn("origin", F.lit("rated")).select(*columns))
