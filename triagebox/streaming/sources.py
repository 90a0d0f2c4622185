"""Reading input tables as streams and running queries to completion, restartably."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from triagebox.session import scratch_path
from triagebox.sources.storage import hadoop_filesystem
from triagebox.sources.tables import table_path


def _is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file rather than a folder of part files."""
    handle = hadoop_filesystem(spark, path)
    if handle is not None:
        fs, jpath = handle
        return bool(fs.getFileStatus(jpath).isFile())
    # Without a JVM view: a file lists as itself, a folder as the part files inside it.
    listed = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return len(listed) == 1 and listed[0]["path"].rstrip("/").endswith("/" + name)


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, with the schema of its current contents.

    New part files added to a table folder later are picked up by the next run of the same
    query (same checkpoint), and only those.
    """
    path = table_path(tables_dir, name)
    reader: DataStreamReader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_single_file(spark, path):
        return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(tables_dir.rstrip("/"))
    return reader.parquet(path)


def run_folder(spark: SparkSession, out_dir: str | None, label: str) -> str:
    """Where a streaming job keeps its sink and checkpoint: ``out_dir`` when given (so a
    restart resumes), else a new folder under the shared checkpoint root."""
    return f"{out_dir.rstrip('/')}/{label}" if out_dir else scratch_path(spark, label)


def run_append(stream: DataFrame, folder: str) -> str:
    """Append a stream's rows to a Parquet table, exactly once, until the input is drained."""
    sink = f"{folder}/data"
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()
    return sink


def run_batches(stream: DataFrame, folder: str, on_batch: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Run ``on_batch(batch, batch_id)`` for every micro-batch until the input is drained.

    A batch re-run after a failure gets the same id, so ``on_batch`` must be idempotent
    per id (overwrite what the id owns).
    """
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
