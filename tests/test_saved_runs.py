"""Work that outlives a run: frozen selections, stored rankings, saved models, configuration files and recorded inputs."""

from __future__ import annotations

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tables import export_rows, write_tables
from triagebox.operators import fold_scorers
from triagebox.plans import gate_jobs, scorer_store
from triagebox.plans.config_runs import gate_config_files, report_values
from triagebox.plans.ranking_store import selection_changes, store_ranking
from triagebox.sources.config_files import parse_config
from triagebox.sources.tables import read_table

ISSUES = [("A-1", "Blocker", "1"), ("A-2", "Major", "2"), ("A-3", "Major", "3"), ("A-4", "Trivial", "4")]
SHEET = [(i, f"A-{i}", "0.5", "0.5", "0.5", None, None, None) for i in range(1, 5)]
CONFIGS = [("q_decile", None, None, None, None, None, None, None)]


def test_configuration_files(spark, sf0001, workdir):
    texts = {
        "strict": '{"C_min": 0.5, "S_min": 0.5, "notes": "x"}', "tenth": '{"config_id": "q", "rule": "LOCKED_GATE_V2", "S_min_quantile": 0.1, "V_max_quantile": 0.9}',
        "rule": '{"rule": "locked_gate_v1"}', "level": '{"rule": "LOCKED_GATE_V2", "S_min_quantile": 0.1}', "broken": "{", "list": "[1]", "words": '{"C_min": "0.5"}', "twice": '{"config_id": "strict"}',
    }
    os.makedirs(f"{workdir}/configs")
    for name, text in texts.items():
        with open(f"{workdir}/configs/{name}.json", "w") as file:
            file.write(text)
    refused = gate_config_files(spark, sf0001, f"{workdir}/configs", f"{workdir}/out", ks=[20, 50])
    assert sorted(os.path.basename(file) for file in refused) == ["broken.json", "level.json", "list.json", "rule.json", "twice.json", "words.json"]
    values = {r["path"]: r["text_value"] or r["number_value"] for r in report_values(spark, f"{workdir}/out", ["q"]).collect()}
    for row in gate_jobs.gate_report(spark, sf0001, ks=[20, 50]).collect():  # the stored q_decile has the same levels
        assert values["gate_rule"] == row["gate_rule"] and values["thresholds/S_q"] == pytest.approx(row["S_q"])
        assert all(values[f"{row['K']}/{name}"] == row[name] for name in ("K", "baseline_count", "ready_count", "deferred_count", "deferred_rate"))
        assert all(values[f"{row['K']}/deferred_reason_counts/{reason}"] == n for reason, n in row["deferred_reason_counts"].items())
    strict = [f for f in os.listdir(f"{workdir}/out/reports/strict") if f.endswith(".json")]
    with open(f"{workdir}/out/reports/strict/{strict[0]}") as file:
        assert len(strict) == 1 and set(json.load(file)) == {"gate_rule", "20", "50"}
    assert spark.read.parquet(f"{workdir}/out/ready").select("config_id", "K").distinct().count() >= 2


def test_config_numbers_must_be_numbers():
    assert parse_config("a", '{"S_min": 1}')[0].S_min == 1.0 and parse_config("a", '{"S_min": null}')[0].S_min is None
    assert parse_config("a", '{"S_min": true}')[0] is None


def test_selection_changes_by_hand(spark, workdir):
    def export(specs):
        return spark.read.parquet(write_tables(spark, f"{workdir}/{len(specs)}", export=export_rows(specs)) + "/issue_export.parquet")

    store_ranking(spark, f"{workdir}/store", export([*ISSUES, (None, "Blocker", "9")]))
    assert {r["change"] for r in selection_changes(spark, f"{workdir}/store", [2]).collect()} == {"entered"}
    store_ranking(spark, f"{workdir}/store", export([*ISSUES[:1], ("A-2", "bad", "2"), *ISSUES[2:], (None, "Blocker", "9"), ("A-6", "Blocker", "0")]))
    rows = selection_changes(spark, f"{workdir}/store", [2, 9]).where("K = 2").orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, "A-1", 1, 2, "stayed"), (5, None, 2, 3, "left"), (6, "A-6", None, 1, "entered")]


def test_saved_scorers_are_learned_once(spark, sf0001, workdir, monkeypatch):
    first = scorer_store.score_backlog(spark, sf0001, store=workdir).cache()
    monkeypatch.setattr(scorer_store, "learn_scorers", None)  # learning again would fail
    again = scorer_store.score_backlog(spark, sf0001, store=workdir, out_dir=f"{workdir}/out")
    assert first.exceptAll(again).isEmpty() and first.where("C IS NULL OR S IS NULL OR V IS NULL").isEmpty()
    assert spark.read.parquet(f"{workdir}/out/backlog_scores").columns == ["line_no", "issue_key", "C", "S", "V"]
    rated = read_table(spark, sf0001, "rated_issues")
    for score in fold_scorers.SCORES:
        truth = rated.select("line_no", fold_scorers.rating(score).alias("truth")).where("truth IS NOT NULL")
        pairs = truth.join(first.where("origin = 'rated'"), "line_no")
        mean = truth.agg(F.avg("truth")).first()[0]
        correlation, error, usual = pairs.agg(F.corr(score, "truth"), F.avg(F.abs(F.col(score) - F.col("truth"))), F.avg(F.abs(F.col("truth") - mean))).first()
        assert correlation > 0.6 and error < 0.8 * usual


def test_unrated_scores_are_neutral(spark):
    schema = "line_no bigint, req_id string, class string, text string, C string, S string, V string"
    rated = spark.createDataFrame([(1, "A", "Bug", "broken", "0.9", "n/a", None), (2, None, None, None, "0.1", "7", "")], schema)
    models = fold_scorers.learn_scorers(rated, 2)
    scored = fold_scorers.Scorers(models.__getitem__, 2).score_rated(rated.drop("C", "S", "V")).collect()
    assert len(scored) == 2 and all(r["S"] == r["V"] == 0.5 and 0 <= r["C"] <= 1 for r in scored)
