"""Records of CSV files whose quoted fields may hold line breaks, each file read by many tasks.

Spark reads such files whole, since a line break may lie inside quotes. Here every byte range is read
as lines. Whether a range begins inside quotes follows from the number of quotes before it, so ranges
are counted first. Then each line goes to the range in which its record begins, where lines are put
together to records. So the text is shuffled once.

Counting is right only where quotes stand around whole fields, as writers of CSV place them. Every
record is checked for that. If all records of a file pass, they are the ones a reader of the
whole file would find.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F


def misplaced_quotes(record: Column) -> Column:
    """Whether a quote stands inside a plain field, text touches a quoted one, or a quote isn't closed."""
    return F.regexp_replace(record, '"[^"]*"', '"').rlike('[^,"]"|"[^,"]')


def _quotes(line: str) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(F.col(line), F.lit('"')))


def _begins_record(quotes_before: str, inside: int = 0) -> Column:
    """Whether a record begins with this line, for text that begins outside (0) or ``inside`` (1) quotes."""
    return (F.col(quotes_before) % 2 == inside) & ~F.col("blank")


def _sum_before(column: str | Column, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _ranges(lines: DataFrame) -> DataFrame:
    """One row for each byte range: the records begun before it, its first line that begins a record,
    and the last earlier range in which one begins."""
    marks = lines.select("file", "range", "size", "seq", "blank", _quotes("value").alias("quotes"))
    marks = marks.withColumn("earlier", _sum_before("quotes", Window.partitionBy("file", "range", "size").orderBy("seq")))
    begun = [F.count_if(_begins_record("earlier", inside)).alias(f"begun_{inside}") for inside in (0, 1)]
    first = [F.min(F.when(_begins_record("earlier", inside), F.col("seq"))).alias(f"first_{inside}") for inside in (0, 1)]
    ranges = marks.groupBy("file", "range", "size").agg(F.sum("quotes").alias("quotes"), *begun, *first)
    in_file = Window.partitionBy("file").orderBy("range")
    outside = _sum_before("quotes", in_file) % 2 == 0
    ranges = ranges.select("file", "range", "size", *(F.when(outside, F.col(f"{c}_0")).otherwise(F.col(f"{c}_1")).alias(c) for c in ("begun", "first")))
    last = F.max(F.when(F.col("begun") > 0, F.col("range"))).over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    return ranges.select("file", "range", "size", "first", _sum_before("begun", in_file).alias("records_before"), last.alias("last_begun"))


def split_records(spark: SparkSession, files: list[str], line_end: str) -> DataFrame:
    """file, record_no (from 1, blank lines not counted), record, and whether its quotes are ``misplaced``.

    With ``line_end`` "\\r\\n" a record that ends otherwise counts as misplaced too. The number of ranges
    follows ``spark.sql.files.maxPartitionBytes``; compressed files are one range each. Partitions follow
    the order of files and records.
    """
    block = [F.col("_metadata.file_block_start").alias("range"), F.col("_metadata.file_block_length").alias("size")]
    place = [F.input_file_name().alias("file"), *block, F.monotonically_increasing_id().alias("seq")]
    lines = spark.read.option("lineSep", "\n").text(files).select(*place, "value").withColumn("blank", F.col("value").isin("", "\r"))

    # Spark may cut the files otherwise in this second reading, if executors came or went. Such a file counts as misplaced.
    lines = lines.join(F.broadcast(_ranges(lines)), ["file", "range", "size"], "left")
    home = F.when(F.col("seq") >= F.col("first"), F.col("range")).otherwise(F.coalesce("last_begun", "range"))
    lines = lines.select("file", home.alias("home"), "range", "seq", "records_before", "blank", "value").repartitionByRange("file", "home")

    in_home = Window.partitionBy("file", "home").orderBy("range", "seq")
    lines = lines.withColumn("earlier", _sum_before(_quotes("value"), in_home))
    begun = F.count_if(_begins_record("earlier")).over(in_home)
    lines = lines.withColumn("record_no", F.coalesce(F.first("records_before").over(in_home), F.lit(0)) + begun)
    between_records = F.col("blank") & (F.col("earlier") % 2 == 0)
    parts = F.array_sort(F.collect_list(F.struct("range", "seq", "value")))
    record = F.array_join(F.transform(parts, lambda part: part["value"]), "\n").alias("record")
    records = lines.where(~between_records).groupBy("file", "home", "record_no").agg(record, F.bool_or(F.isnull("records_before")).alias("recut"))
    if line_end == "\n":
        return records.select("file", "record_no", "record", (F.col("recut") | misplaced_quotes(F.col("record"))).alias("misplaced"))
    text = F.regexp_replace("record", r"\r\z", "")
    misplaced = F.col("recut") | ~F.endswith("record", F.lit("\r")) | misplaced_quotes(text)
    return records.select("file", "record_no", text.alias("record"), misplaced.alias("misplaced"))
