"""Scorers learned from rated issues, and the agreement of two sets of scores."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from triagebox.operators.agreement import agreement
from triagebox.operators.scorers import apply_scorer, learn_scorer
from triagebox.plans import score_jobs
from triagebox.sources.tables import read_table

SIDE = "score string, key string, line_no bigint, value double"


@pytest.mark.parametrize("score", ["C", "S", "V"])
def test_learned_scores_follow_ratings_not_seen(spark, sf001, score):
    rated = read_table(spark, sf001, "rated_issues")
    held_out = F.pmod(F.xxhash64("req_id"), F.lit(5)) == 0
    scored = apply_scorer(learn_scorer(rated.where(~held_out), score), rated.where(held_out), "learned")
    truth = rated.select("line_no", F.expr(f"try_cast({score} AS double)").alias("truth")).where("truth BETWEEN 0 AND 1")
    assert scored.join(truth, "line_no").agg(F.corr("learned", "truth")).first()[0] > 0.6


def test_odd_ratings_and_texts(spark):
    schema = "line_no bigint, req_id string, system string, class string, text string, C string"
    rows = [(1, "A", "a", "Bug", "broken", "0.9"), (2, "A", "a", "Bug", "broken", "0.9"), (3, None, None, None, None, "0.1"), (4, "B", "b", "", "", "n/a"), (5, "C", "c", "Bug", "x", "7")]
    issues = spark.createDataFrame(rows, schema)
    out = apply_scorer(learn_scorer(issues, "C"), issues, "criticality").collect()
    assert len(out) == 5 and all(0 <= row["criticality"] <= 1 for row in out)
    assert learn_scorer(issues.where("line_no > 3"), "C") is None
    assert {row["criticality"] for row in apply_scorer(None, issues, "criticality").collect()} == {None}


def test_learned_scorers_feed_the_merge(spark, sf0001):
    rated = read_table(spark, sf0001, "rated_issues")
    names = {"criticality": "C", "specificity": "S", "volatility": "V"}
    scorers = {name: score_jobs.learned_scorer(rated, score, name) for name, score in names.items()}
    merged = score_jobs.run_readiness_scoring(spark, sf0001, scorers, K=20).collect()
    assert len(merged) >= 20 and all(row[score] is not None for row in merged for score in "CSV")


def test_agreement_by_hand(spark):
    automatic = [("C", "a", 1, 0.9), ("C", "a", 2, 0.1), ("C", "b", 3, 0.2), ("C", "c", 4, 0.2), ("C", None, 5, 0.5), ("C", "d", 6, float("inf")), ("S", "a", 1, 0.5)]
    manual = [("C", "a", 1, 0.2), ("C", "b", 2, 0.4), ("C", "c", 3, 0.6), ("C", "d", 4, 0.5), ("S", "a", 1, 0.25)]
    out = {r["score"]: r for r in agreement(spark.createDataFrame(automatic, SIDE), spark.createDataFrame(manual, SIDE), ("C", "S", "V")).collect()}
    assert out["C"]["n_pairs"] == 3 and out["C"]["mean_diff"] == pytest.approx(-0.7 / 3)
    assert out["C"]["rank_corr"] == pytest.approx(0.8660254)  # ranks 1, 2.5, 2.5 and 1, 2, 3
    assert (out["S"]["n_pairs"], out["S"]["mean_abs_diff"], out["S"]["rank_corr"]) == (1, 0.25, None)
    assert (out["V"]["n_pairs"], out["V"]["mean_diff"], out["V"]["rank_corr"]) == (0, None, None)
