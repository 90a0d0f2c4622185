"""The stored backlog of current issues."""

from __future__ import annotations

import itertools
import os

from tables import EXPORT_SCHEMA
from triagebox.plans.backlog import current_issues, read_backlog, refresh_backlog


def _line(number, key, updated, status):
    return (number, "7", key, "A", "1", updated, "Bug", status, "Major", "a summary", None)


LINES = [
    _line(1, "A-1", "20", "Open"), _line(2, "A-1", "1e1", "Closed"), _line(3, "A-2", "yesterday", "Open"), _line(4, "A-2", None, None),
    _line(5, None, "5", "Open"), _line(6, None, "5", "Open"), _line(7, "A-3", "5", "Open"), _line(8, "A-3", "5.0", "Closed"), _line(9, "NA", "1", "Open"),
]
CURRENT = [1, 4, 5, 6, 8, 9]


def _numbers(df):
    return sorted(row["line_no"] for row in df.collect())


def test_latest_update_wins(spark):
    rows = {r["line_no"]: r for r in current_issues(spark.createDataFrame(LINES, EXPORT_SCHEMA)).collect()}
    assert sorted(rows) == CURRENT and rows[4]["status"] is None


def test_deliveries_in_any_order(spark, workdir):
    parts = [LINES[:4], LINES[4:8], LINES[3:]]
    for number, order in enumerate(itertools.permutations(parts)):
        store = os.path.join(workdir, str(number))
        assert read_backlog(spark, store) is None
        for part in (*order, order[0]):
            result = refresh_backlog(spark, store, spark.createDataFrame(part, EXPORT_SCHEMA))
        assert _numbers(result) == CURRENT


def test_unfinished_refresh_is_passed_over(spark, workdir):
    refresh_backlog(spark, workdir, spark.createDataFrame(LINES[:4], EXPORT_SCHEMA))
    os.makedirs(os.path.join(workdir, "version=2"))  # a refresh that broke off
    assert _numbers(read_backlog(spark, workdir)) == [1, 4]
    assert _numbers(refresh_backlog(spark, workdir, spark.createDataFrame(LINES[4:], EXPORT_SCHEMA))) == CURRENT
