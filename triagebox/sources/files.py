"""CSV stage files and JSON reports at the edges of a run.

Inside a run tables stay DataFrames (or Parquet when a stage is saved); CSV is only for
exchanging files with people and other tools.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Callable, Hashable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagebox.errors import SchemaError, ValidationError
from triagebox.functions.missing import null_if_missing
from triagebox.session import checkpoint_root
from triagebox.sources.csv_records import split_records
from triagebox.sources.export import EXPORT_COLUMNS, load_issue_export
from triagebox.sources.storage import hadoop_filesystem, is_complete, write_once
from triagebox.sources.tables import table_path

# Options that make Spark's CSV reader keep quoted line breaks and doubled quotes as data.
CSV_READ_OPTIONS = {
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": None,
    "emptyValue": "",
}

# Options that make Spark's CSV writer round-trip text exactly.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_RECORD = "_record"
PEEK_BYTES = 1 << 16
FIRST_RECORD = re.compile(rb'[\r\n]*+(?:[^"\n]++|"[^"]*+")*+\n')


def first_records(spark: SparkSession, path: str) -> dict[str, str]:
    """The first record, with its line end, of each CSV file at ``path`` (a file, a folder or a pattern of either)."""
    files, root = hadoop_filesystem(spark, path)
    codecs = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(files.getConf())
    inputs = [status.getPath() for match in files.globStatus(root) or () for status in files.listStatus(match.getPath()) if status.isFile()]
    found = {}
    for file in sorted(inputs, key=str):
        if file.getName().startswith(("_", ".")):
            continue
        stream, codec = files.open(file), codecs.getCodec(file)
        if codec:
            stream = codec.createInputStream(stream)
        text, record = b"", None
        while not record and (more := bytes(stream.readNBytes(PEEK_BYTES))):
            text += more
            record = FIRST_RECORD.match(text)
        stream.close()
        if text:
            found[file.toString()] = (record[0] if record else text).decode(errors="replace").removeprefix("\ufeff")
    return found


def line_end(record: str) -> str:
    """How a file ends its records. Spark would take the first line end it meets, even one inside quotes."""
    return "\r\n" if record.endswith("\r\n") else "\n"


def files_by(records: dict[str, str], layout: Callable[[str], Hashable]) -> dict:
    """The files of ``first_records`` that share a layout."""
    groups: dict = {}
    for file, record in records.items():
        groups.setdefault(layout(record), []).append(file)
    return groups


def _text_fields(fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType()) for name in (*fields, _RECORD)])


def _csv_options(end: str) -> dict[str, str]:
    """Options that also keep the source text of records with more or fewer fields than wanted."""
    given = {key: value for key, value in CSV_READ_OPTIONS.items() if value is not None}
    return given | {"columnNameOfCorruptRecord": _RECORD, "lineSep": end}


def _csv_reader(spark: SparkSession, fields: list[str], end: str) -> DataFrameReader:
    return spark.read.schema(_text_fields(fields)).options(**_csv_options(end))


def _too_long(fields: int) -> Column:
    """Whether a record has more than ``fields`` fields, by the commas outside its quotes."""
    commas = F.length(F.regexp_replace(F.regexp_replace(_RECORD, '"[^"]*"', ""), "[^,]", ""))
    return F.coalesce(commas >= fields, F.lit(False))


def _split_export(spark: SparkSession, files: list[str], end: str) -> DataFrame:
    """Export records with their file and place, read by many tasks."""
    fields = F.from_csv("record", _text_fields(list(EXPORT_COLUMNS)).simpleString(), _csv_options(end))
    records = split_records(spark, files, end).select("file", F.col("record_no").alias("_seq"), "misplaced", fields.alias("_fields"))
    return records.select("file", "_seq", "misplaced", "_fields.*").select("file", "_seq", "misplaced", _too_long(len(EXPORT_COLUMNS)).alias("_long"), *EXPORT_COLUMNS)


def _whole_export(spark: SparkSession, files: list[str], end: str) -> DataFrame:
    """The same columns, each file read by one task."""
    marks = [F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("_seq"), F.lit(False).alias("misplaced")]
    return _csv_reader(spark, list(EXPORT_COLUMNS), end).csv(files).select(*marks, _too_long(len(EXPORT_COLUMNS)).alias("_long"), *EXPORT_COLUMNS)


def read_export_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Headerless ten-column export files as (records, files).

    ``records`` has each record's file, its place there from 1 (blank lines not counted), its
    ``line_no`` over all files in path order, and the ten columns; short records end in NULLs. A file
    with an over-long record is refused whole: ``files`` (file, records, refused) lists every file.

    A large file is read by many tasks. Only a file with quotes inside plain fields is read again by
    one task. The parsed records are saved in the checkpoint folder, in partitions that follow ``line_no``.
    """
    checkpoint_root(spark)
    layouts = files_by(first_records(spark, path), line_end)
    if not layouts:
        raise ValidationError(f"no records at {path}")
    parsed = reduce(DataFrame.union, (_split_export(spark, files, end) for end, files in layouts.items()))
    parsed = (parsed.orderBy("file", "_seq") if len(layouts) > 1 else parsed).checkpoint(eager=True)
    odd = {row["file"] for row in parsed.where("misplaced").select("file").distinct().collect()}
    if odd:
        whole = reduce(DataFrame.union, (_whole_export(spark, files, end) for end, files in layouts.items()))
        parsed = parsed.where(~F.col("file").isin(odd)).union(whole.where(F.col("file").isin(odd))).orderBy("file", "_seq").checkpoint(eager=True)
    files = parsed.groupBy("file").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("records"), F.bool_or("_long").alias("refused"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    accepted = files.where("NOT refused").withColumn("_before", F.coalesce(F.sum("records").over(earlier), F.lit(0)))
    record_no = F.col("_seq") - F.col("_first") + 1
    records = parsed.join(F.broadcast(accepted), "file").select(
        "file",
        record_no.alias("record_no"),
        (F.col("_before") + record_no).alias("line_no"),
        *(null_if_missing(F.col(c)).alias(c) for c in EXPORT_COLUMNS),
    )
    return records, files.select("file", "records", "refused")


def read_issue_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """The issue table of an export given as CSV files; a record with more than ten fields fails the read."""
    records, files = read_export_files(spark, path)
    refused = [row["file"] for row in files.where("refused").orderBy("file").collect()]
    if refused:
        raise ValidationError(f"files with records of more than {len(EXPORT_COLUMNS)} fields: {refused}")
    return load_issue_export(records)


def import_issue_export(spark: SparkSession, path: str, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the issue table the jobs read from the export files at ``path``, leaving out refused files.

    Returns ``read_export_files``'s records and files. A completed table in ``tables_dir`` is an error.
    """
    table = table_path(tables_dir, "issue_export")
    if is_complete(spark, table):
        raise ValidationError(f"{tables_dir} already holds an issue export")
    records, files = read_export_files(spark, path)
    write_table(load_issue_export(records).sortWithinPartitions("line_no"), table)  # partitions are in order already
    return records, files


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``line_no``: 1-based position of each row in file order (files in path order).

    Rows are marked with their file and scan sequence right at the read, before anything
    can reorder them, then positioned by a distributed sort on (file, sequence).
    """
    from triagebox.operators.ordering import ordered_index

    marked = df.withColumn("_file", F.input_file_name()).withColumn("_seq", F.monotonically_increasing_id())
    numbered = ordered_index(marked, [F.col("_file"), F.col("_seq")], "_line")
    return numbered.withColumn("line_no", F.col("_line") + 1).drop("_file", "_seq", "_line")


def read_score_table_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a score table saved as CSV with a header (issue_key, C, S, V and optional
    reasons), keeping file order as ``line_no`` and parsing scores by the number rule."""
    from triagebox.sources.score_sheet import load_score_sheet

    return load_score_sheet(with_file_order(read_stage_table(spark, path)))


def read_stage_table(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header: every column is text, and missing tokens become NULL.

    Columns are matched by exact name, in whatever order each file has them; a file without a column
    gives NULL. A record with more fields than its header fails the read.
    """
    layouts = files_by(first_records(spark, path), lambda record: (tuple(next(csv.reader([record.strip("\r\n")]))), line_end(record)))
    if not layouts:
        raise SchemaError(f"no CSV file with a header at {path}")
    names = list(dict.fromkeys(name for header, _ in layouts for name in header))
    parts = []
    for (header, end), files in layouts.items():
        fields = [f"_f{i}" for i in range(len(header))]  # names may differ in case only
        raw = _csv_reader(spark, fields, end).option("header", "true").csv(files)
        if raw.where(_too_long(len(header))).head(1):
            raise ValidationError(f"records with more fields than the header {list(header)} in {files}")
        parts.append(raw.select(*(null_if_missing(F.col(f"_f{header.index(n)}") if n in header else F.lit(None).cast("string")).alias(n) for n in names)))
    return reduce(DataFrame.union, parts)


def _csv_safe(df: DataFrame) -> DataFrame:
    """CSV has no arrays or maps: serialise them as JSON text."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_table(df: DataFrame, path: str, order_by: list[str | Column] | None = None, fmt: str = "parquet") -> bool:
    """Write ``df`` to the new folder ``path`` (Parquet, CSV or JSON lines); with ``order_by``
    the part files follow that order. A folder holding a completed write is kept as it is
    (a restarted run resumes); returns whether it wrote."""
    out = df.orderBy(*order_by) if order_by else df

    def write(target: str) -> None:
        if fmt == "csv":
            writer = _csv_safe(out).write.mode("errorifexists")
            for key, value in CSV_WRITE_OPTIONS.items():
                writer = writer.option(key, value)
            writer.csv(target)
        elif fmt == "json":
            out.write.mode("errorifexists").option("ignoreNullFields", "false").json(target)
        else:
            out.write.mode("errorifexists").parquet(target)

    return write_once(df.sparkSession, path, write)


def write_sets(
    df: DataFrame, path: str, set_col: str = "K", order_by: list[str] | None = None, fmt: str = "parquet", sets: Iterable = ()
) -> bool:
    """Write one folder per selection (``K=50/``, ``K=100/`` ...) in one partitioned write
    (Parquet, CSV or JSON lines), each folder in ``order_by`` order. Each of ``sets`` gets a folder even
    if it has no rows."""
    keys = [set_col, *(order_by or [])]
    out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    options = {"csv": CSV_WRITE_OPTIONS, "json": {"ignoreNullFields": "false"}}.get(fmt, {})
    if fmt == "csv":
        out = _csv_safe(out)

    def write(target: str) -> None:
        empty = df.sparkSession.createDataFrame([], out.drop(set_col).schema)
        for value in sets:
            empty.write.format(fmt).options(**options).save(f"{target}/{set_col}={value}")
        out.write.format(fmt).options(**options).mode("append").partitionBy(set_col).save(target)

    return write_once(df.sparkSession, path, write)


def write_report(df: DataFrame, path: str) -> bool:
    """Save a small report DataFrame as JSON lines in one file, keeping NULL fields."""
    return write_table(df.coalesce(1), path, fmt="json")
