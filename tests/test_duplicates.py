"""Repeated keys and repeated lines, on hand-worked exports."""

from __future__ import annotations

from tables import write_tables
from triagebox.plans import export_jobs


def _line(number, key, status, description=None):
    return (number, "7", key, "A", "1", "2", "Bug", status, "Major", "a summary", description)


def test_versions_and_repeats_of_a_key(spark, workdir):
    lines = [
        _line(1, "A-1", "Open"), _line(2, "A-1", "Open"), _line(3, "A-1", "Closed"), _line(4, "A-1", "Open", "Open"),
        _line(5, "A-2", "Open"), _line(6, None, "Open"), _line(7, None, "Open"), _line(8, "A-3", None, "x"), _line(9, "A-3", "x", None),
    ]
    folder = write_tables(spark, workdir, export=lines)
    keys = {tuple(r) for r in export_jobs.duplicate_issue_keys(spark, folder).collect()}
    assert keys == {("A-1", 4, 3, 1, 4), ("A-3", 2, 2, 8, 9)}
    rows = {tuple(r) for r in export_jobs.duplicate_export_rows(spark, folder).collect()}
    assert rows == {(1, "A-1", 2), (6, None, 2)}


def test_no_lines(spark, workdir):
    folder = write_tables(spark, workdir, export=[])
    assert export_jobs.duplicate_issue_keys(spark, folder).collect() == []
    assert export_jobs.duplicate_export_rows(spark, folder).collect() == []
