"""Global ranks, top-K selections and the distributed ordering underneath them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from triagebox.operators.baseline import annotate_rank_keys, expand_ks, normalize_ks, rank_all, rank_top, rank_within_groups
from triagebox.operators.ordering import ordered_index, top_rows

RANK_COLUMNS = "line_no bigint, issue_key string, project string, created_ts string, updated_ts string, issue_type string, status string, priority string, text_len bigint, text string"


def _issues(spark, rows):
    full = [(i + 1, key, proj, ts, None, "Bug", "Open", prio, 40, "t" * 40) for i, (key, prio, ts, proj) in enumerate(rows)]
    return annotate_rank_keys(spark.createDataFrame(full, RANK_COLUMNS))


def test_rank_order_hand_made(spark):
    rows = [("K-9", "Major", "1000", "A"), ("K-10", "Major", "1000", "A"), ("K-2", "Major", "999", "A"),
            ("K-3", "Blocker", "5000", "A"), ("K-4", "Trivial", "1", "A"), ("K-5", "Critical", "7000", "A"),
            ("K-6", "Minor", "2", "A")]
    ranked = rank_all(_issues(spark, rows)).orderBy("rank_priority_only").collect()
    assert [r["issue_key"] for r in ranked] == ["K-3", "K-5", "K-2", "K-10", "K-9", "K-6", "K-4"]
    assert [r["rank_priority_only"] for r in ranked] == list(range(1, 8))
    top = rank_top(_issues(spark, rows), 3).orderBy("rank_priority_only").collect()
    assert [r["issue_key"] for r in top] == ["K-3", "K-5", "K-2"]


def test_time_sorts_as_number_and_null_keys_last(spark):
    rows = [("B", "Major", "10", "A"), ("A", "Major", "9", "A"), (None, "Major", "9", "A"), ("A", "Major", "9.5e0", "A")]
    ranked = rank_all(_issues(spark, rows)).orderBy("rank_priority_only").collect()
    assert [(r["issue_key"], r["line_no"]) for r in ranked] == [("A", 2), (None, 3), ("A", 4), ("B", 1)]


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_ranks_do_not_depend_on_partitioning(spark, partitions):
    rng = random.Random(partitions)
    prios = ["Blocker", "Critical", "Major", "Minor", "Trivial"]
    rows = [(f"K-{rng.randint(1, 40)}" if rng.random() > 0.05 else None, rng.choice(prios), str(rng.randint(1, 30)), "A")
            for _ in range(400)]
    df = _issues(spark, rows).repartition(partitions)
    got = {r["line_no"]: r["rank_priority_only"] for r in rank_all(df).collect()}
    key = lambda r: (r["priority_ordinal"], r["created_num"], (r["issue_key"] is None, r["issue_key"] or ""), r["line_no"])
    expected = {r["line_no"]: i + 1 for i, r in enumerate(sorted(df.collect(), key=key))}
    assert got == expected
    top = {r["line_no"]: r["rank_priority_only"] for r in rank_top(df, 25).collect()}
    assert top == {k: v for k, v in expected.items() if v <= 25}


def test_ordered_index_matches_python_sort(spark):
    values = [random.Random(7).random() for _ in range(1)] + [float(x % 13) for x in range(300)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, v double").repartition(7)
    got = sorted((r["_pos"], r["v"]) for r in ordered_index(df, [F.col("v"), F.col("id")]).collect())
    assert [p for p, _ in got] == list(range(len(values)))
    assert [v for _, v in got] == sorted(values)


@pytest.mark.parametrize("window_limit", ["1000", "5"])
def test_top_rows_paths_agree(spark, window_limit):
    """The two-level tree and the distributed sort give the same rows."""
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", window_limit)
    try:
        df = spark.range(0, 500, 1, 23).select((F.col("id") * 7919 % 500).alias("v"), (F.col("id") % 3).alias("w"))
        out = sorted((r["pos"], r["v"]) for r in top_rows(df, [F.col("w").desc(), F.col("v")], 20, "pos", 23).collect())
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
    expected = sorted(((w, v) for v, w in ((i * 7919 % 500, i % 3) for i in range(500))), key=lambda t: (-t[0], t[1]))[:20]
    assert out == [(i + 1, v) for i, (_, v) in enumerate(expected)]


def test_selection_sets_nest_and_ks_normalise(spark):
    df = spark.range(1, 31).select(F.col("id").alias("rank_priority_only"))
    sets = expand_ks(df, [10, 3, 10, 20]).collect()
    by_k = {}
    for r in sets:
        by_k.setdefault(r["K"], set()).add(r["rank_priority_only"])
    assert sorted(by_k) == [3, 10, 20]
    assert by_k[3] <= by_k[10] <= by_k[20]
    assert normalize_ks((500, 50, 50)) == [50, 500]
    with pytest.raises(ValueError):
        normalize_ks([])
    with pytest.raises(ValueError):
        normalize_ks([0, 5])


def test_rank_within_groups_keeps_top_n_per_group(spark):
    rows = [(f"K-{i}", "Major", str(100 - i), "HOT" if i % 3 else None) for i in range(60)]
    out = rank_within_groups(_issues(spark, rows), "project", 4).collect()
    groups = {}
    for r in out:
        groups.setdefault(r["project"], []).append((r["group_rank"], r["created_num"]))
    assert set(groups) == {"HOT", None}
    for ranks in groups.values():
        assert sorted(g for g, _ in ranks) == [1, 2, 3, 4]
        assert [c for _, c in sorted(ranks)] == sorted(c for _, c in ranks)


def test_rank_within_groups_beyond_window_limit(spark):
    """Above the window group limit the distributed path must give the same ranks."""
    rows = [(f"K-{i % 23}", ["Major", "Minor"][i % 2], str(300 - i % 50), ["HOT", "HOT", "X", None][i % 4]) for i in range(200)]
    df = _issues(spark, rows).repartition(5)
    small = {(r["line_no"], r["group_rank"]) for r in rank_within_groups(df, "project", 40, partitions=5).collect()}
    salted = {(r["line_no"], r["group_rank"]) for r in rank_within_groups(df, "project", 40, partitions=None).collect()}
    assert salted == small
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "10")
    try:
        large = {(r["line_no"], r["group_rank"]) for r in rank_within_groups(df, "project", 40).collect()}
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
    assert large == small and len(small) == 40 + 40 + 40
