"""Reading messy export CSV and writing stage tables and reports."""

from __future__ import annotations

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from triagebox.errors import ValidationError
from triagebox.sources import csv_records
from triagebox.sources.csv_records import split_records
from triagebox.sources.files import import_issue_export, read_export_files, read_issue_export_csv, read_stage_table, write_report, write_table

# A made-up export: quoted line break, doubled quote, backslash before a closing quote,
# a blank line, a short row and a missing token.
MESSY = (
    '1,AB-1,AB,100,101,Bug,Open,Major,"first line\nsecond line",\n'
    '2,AB-2,AB,102,103,Bug,Open,Minor,"he said ""hi""",d\n'
    "\n"
    '3,AB-3,AB,104,105,Task,Closed,Trivial,"ends with \\\\",NA\n'
    "4,AB-4,AB,106,107,Bug,Open,Major,short row\n"
)


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_read_messy_export(spark, workdir):
    path = os.path.join(workdir, "export.csv")
    _write(path, MESSY)
    rows = read_issue_export_csv(spark, path).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == [1, 2, 3, 4]
    assert rows[0]["summary"] == "first line\nsecond line"
    assert rows[1]["summary"] == 'he said "hi"' and rows[1]["description"] == "d"
    assert rows[2]["summary"] == "ends with \\\\" and rows[2]["description"] is None
    assert rows[3]["summary"] == "short row" and rows[3]["description"] is None


def test_long_row_fails(spark, workdir):
    path = os.path.join(workdir, "long.csv")
    _write(path, "1,A-1,A,1,2,Bug,Open,Major,s,d\n2,A-2,A,1,2,Bug,Open,Major,s,d,extra\n")
    with pytest.raises(ValidationError):
        read_issue_export_csv(spark, path)


def test_stage_table_round_trip(spark, workdir):
    df = spark.createDataFrame(
        [(1, " padded ", 'quote " inside', "line\nbreak", ["low_S"]), (2, "", None, "x", [])],
        "rank bigint, a string, b string, c string, reasons array<string>",
    )
    out = os.path.join(workdir, "stage")
    write_table(df, out, order_by=["rank"], fmt="csv")
    back = read_stage_table(spark, out).orderBy("rank").collect()
    # Empty text reads back as missing, as the empty string is a missing token of exports.
    assert [(r["a"], r["b"], r["c"]) for r in back] == [(" padded ", 'quote " inside', "line\nbreak"), (None, None, "x")]
    assert [json.loads(r["reasons"]) for r in back] == [["low_S"], []]


def test_report_keeps_null_fields(spark, workdir):
    out = os.path.join(workdir, "report")
    write_report(spark.createDataFrame([(1, None)], "n bigint, S_q double"), out)
    lines = [line for f in os.listdir(out) if f.endswith(".json") for line in open(os.path.join(out, f))]
    assert json.loads(lines[0]) == {"n": 1, "S_q": None}


def test_line_numbers_follow_file_order_across_files(spark, workdir):
    folder = os.path.join(workdir, "parts")
    os.makedirs(folder)
    # The later file is the larger one, so the reader's own split order differs from path order.
    _write(os.path.join(folder, "part-1.csv"), "".join(f"{i},A-{i},A,1,2,Bug,Open,Major,s{i},\n" for i in range(1, 4)))
    _write(os.path.join(folder, "part-2.csv"), "".join(f"{i},A-{i},A,1,2,Bug,Open,Major,{'x' * 50},\n" for i in range(4, 30)))
    rows = read_issue_export_csv(spark, folder).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == list(range(1, 30))
    assert [r["issue_key"] for r in rows] == [f"A-{i}" for i in range(1, 30)]


def test_score_table_csv(spark, workdir):
    from triagebox.sources.files import read_score_table_csv

    path = os.path.join(workdir, "scores.csv")
    _write(path, "issue_key,C,S,V,reason_C\nA-1,0.5,7.341e-01,NaN,why\nA-2,bad,,0.2,NA\n")
    rows = read_score_table_csv(spark, path).orderBy("line_no").collect()
    assert [(r["line_no"], r["issue_key"], r["C"], r["S"], r["V"], r["reason_C"], r["reason_S"]) for r in rows] == [
        (1, "A-1", 0.5, 0.7341, None, "why", None), (2, "A-2", None, None, 0.2, None, None)]


def test_csv_export_converted_once_then_used_by_jobs(spark, workdir):
    from triagebox.plans import export_jobs, text_jobs
    from triagebox.sources.tables import table_path

    path = os.path.join(workdir, "export.csv")
    _write(path, MESSY + '5,AB-5,AB,108,109,Bug,Open,NA,"a summary that is clearly longer than thirty characters",\n')
    tables = os.path.join(workdir, "tables")
    assert write_table(read_issue_export_csv(spark, path), table_path(tables, "issue_export"), order_by=["line_no"])
    counts = text_jobs.text_filter_counts(spark, tables).collect()[0]
    assert (counts["rows_before"], counts["rows_after"], counts["removed_short_text"]) == (5, 1, 4)
    assert dict(export_jobs.priority_counts(spark, tables).collect()) == {"Major": 2, "Minor": 1, "Trivial": 1}
    # A second conversion into the same folder keeps the completed table instead of replacing it.
    assert not write_table(read_issue_export_csv(spark, path), table_path(tables, "issue_export"))


def test_one_bad_file_is_refused_and_the_others_are_imported(spark, workdir):
    _write(os.path.join(workdir, "a.csv"), '1,A-1,A,1,2,Bug,Open,Major,"two\r\nlines",d\n\n2,A-2,A,1,2,Bug,Open,NA\n')
    _write(os.path.join(workdir, "b.csv"), "3,A-3,A,1,2,Bug,Open,Major,s,d\n4,A-4,A,1,2,Bug,Open,Major,s,d,\n")
    _write(os.path.join(workdir, "c.csv"), "5,A-5,A,1,2,Bug,Open,Major,s,d\n")
    tables = os.path.join(workdir, "tables")
    records, files = import_issue_export(spark, os.path.join(workdir, "*.csv"), tables)
    assert [(os.path.basename(r["file"]), r["records"], r["refused"]) for r in files.orderBy("file").collect()] == [("a.csv", 2, False), ("b.csv", 2, True), ("c.csv", 1, False)]
    assert [(r["issue_key"], r["record_no"], r["line_no"]) for r in records.orderBy("line_no").collect()] == [("A-1", 1, 1), ("A-2", 2, 2), ("A-5", 1, 3)]
    table = spark.read.parquet(f"{tables}/issue_export.parquet").orderBy("line_no").collect()
    assert [(r["summary"], r["priority"]) for r in table] == [("two\r\nlines", "Major"), (None, None), ("s", "Major")]
    with pytest.raises(ValidationError):
        import_issue_export(spark, os.path.join(workdir, "*.csv"), tables)


def test_stage_columns_match_by_exact_name(spark, workdir):
    _write(os.path.join(workdir, "a.csv"), "issue_key,C,c\nA-1,0.5,x\n")
    _write(os.path.join(workdir, "b.csv"), 'rater,"C",issue_key\nr1,NaN,"A\n2"\n')
    table = read_stage_table(spark, workdir)
    assert table.columns == ["issue_key", "C", "c", "rater"]
    assert sorted(map(tuple, table.collect())) == [("A\n2", None, None, "r1"), ("A-1", "0.5", "x", None)]
    _write(os.path.join(workdir, "c.csv"), "issue_key,C\nA-1,0.5,\n")
    with pytest.raises(ValidationError):
        read_stage_table(spark, workdir)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_line_ends_inside_quotes_do_not_end_records(spark, workdir, end):
    records = ['1,A-1,A,1,2,Bug,Open,Major,"a\r\nb\nc",d', "", '2,A-2,A,1,2,Bug,Open,Major,s,"e\nf\r\ng"', "3,A-3,A,1,2,Bug,Open,Major,s,last"]
    path = os.path.join(workdir, "export.csv")
    _write(path, "".join(record + end for record in records))
    rows = read_issue_export_csv(spark, path).orderBy("line_no").collect()
    assert [(r["summary"], r["description"]) for r in rows] == [("a\r\nb\nc", "d"), ("s", "e\nf\r\ng"), ("s", "last")]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("stray", [False, True])
def test_one_large_file_is_read_in_ranges(spark, workdir, end, stray):
    """Made-up records whose quoted line breaks, blank lines and doubled quotes cross the ends of byte ranges."""
    rows, text = [], end
    for i in range(60):
        summary = (f'says "{i}", twice' if i % 3 else f"plain {i}", f"one{end}{end}two,\n" * (i % 5) + "end")
        quoted = ['"' + value.replace('"', '""') + '"' for value in summary]
        text += f"{i},A-{i},A,1,2,Bug,Open,Major,{','.join(quoted)}{end}" + end * (i % 7 == 0)
        rows.append((i + 1, f"A-{i}", *summary))
    if stray:
        text += f'60,A-60,A,1,2,Bug,Open,Major,a 5" pipe,text{end}61,A-61,A,1,2,Bug,Open,Major,next,text{end}'
        rows += [(61, "A-60", 'a 5" pipe', "text"), (62, "A-61", "next", "text")]
    path = os.path.join(workdir, "export.csv")
    with open(path, "w", newline="") as file:
        file.write(text)
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for name in before:
        spark.conf.set(name, "97")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 30
        got = read_issue_export_csv(spark, path).orderBy("line_no").select("line_no", "issue_key", "summary", "description").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert [tuple(row) for row in got] == rows


def _shuffled(df) -> list[str]:
    """The columns of each shuffle in the plan of ``df``."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


def test_text_of_an_export_is_shuffled_once(spark, workdir):
    path = os.path.join(workdir, "export.csv")
    _write(path, MESSY)
    moved = _shuffled(split_records(spark, [path], "\n"))
    assert len([columns for columns in moved if "value#" in columns or "buf#" in columns]) == 1
    records, _ = read_export_files(spark, path)
    assert not [columns for columns in _shuffled(records) if "summary#" in columns]


def test_imported_table_follows_the_files_whatever_their_line_ends(spark, workdir):
    """Made-up files; one of them has a quote inside a plain field, so it is read in another way."""
    for i, end in enumerate(("\n", "\r\n", "\n", "\r\n", "\n")):
        stray = f'{i},S-{i},A,1,2,Bug,Open,Major,a 5" pipe,d{end}' if i == 2 else ""
        _write(os.path.join(workdir, f"{i}.csv"), stray + "".join(f'{i},K-{i}-{k},A,1,2,Bug,Open,Major,"s{end}t",d{end}' for k in range(20)))
    tables = os.path.join(workdir, "tables")
    import_issue_export(spark, os.path.join(workdir, "*.csv"), tables)
    folder = f"{tables}/issue_export.parquet"
    parts = [spark.read.parquet(f"{folder}/{name}").collect() for name in sorted(os.listdir(folder)) if name.startswith("part-")]
    rows = [(row["line_no"], row["issue_key"]) for part in parts for row in part]
    keys = [key for i in range(5) for key in (["S-2"] if i == 2 else []) + [f"K-{i}-{k}" for k in range(20)]]
    assert rows == list(enumerate(keys, 1))


def test_a_file_cut_otherwise_when_read_again_loses_nothing(spark, workdir, monkeypatch):
    _write(os.path.join(workdir, "a.csv"), MESSY)
    _write(os.path.join(workdir, "b.csv"), MESSY)
    found = csv_records._ranges
    monkeypatch.setattr(csv_records, "_ranges", lambda lines: found(lines).withColumn("size", F.col("size") + F.endswith("file", F.lit("b.csv")).cast("int")))
    split = split_records(spark, [os.path.join(workdir, name) for name in ("a.csv", "b.csv")], "\n").groupBy(F.right("file", F.lit(5))).agg(F.bool_or("misplaced"))
    assert dict(map(tuple, split.collect())) == {"a.csv": False, "b.csv": True}
    rows = read_issue_export_csv(spark, workdir).orderBy("line_no").collect()
    assert [(r["line_no"], r["issue_key"]) for r in rows] == [(i + 1, f"AB-{i % 4 + 1}") for i in range(8)]
