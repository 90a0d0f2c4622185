"""Write-once output folders.

Jobs never delete or replace data they did not write in the same run. An output folder is
written once: when it already holds a completed write (Spark's ``_SUCCESS`` marker) a
restarted run keeps and reuses it; a folder left incomplete by a crashed run is reported,
not removed. Streaming jobs give every micro-batch attempt a folder of its own and read back
exactly one completed attempt per batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from triagebox.errors import TriageError

SUCCESS = "_SUCCESS"


class IncompleteOutputError(TriageError):
    """An output folder exists but its write never completed."""


def hadoop_filesystem(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path for ``path``; None in sessions without a JVM view (Spark
    Connect), where the DataFrame-reader fallbacks below are used instead."""
    try:
        jvm = spark._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath
    except Exception:
        return None


def _readable(spark: SparkSession, path: str, recursive: bool) -> bool:
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    try:
        reader.load(path).schema
        return True
    except AnalysisException:
        return False


def exists(spark: SparkSession, path: str) -> bool:
    handle = hadoop_filesystem(spark, path)
    if handle is None:
        return _readable(spark, path, recursive=True)
    fs, jpath = handle
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    marker = f"{path.rstrip('/')}/{SUCCESS}"
    if hadoop_filesystem(spark, marker) is None:
        return _readable(spark, marker, recursive=False)
    return exists(spark, marker)


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    handle = hadoop_filesystem(spark, path)
    if handle is None:
        if not _readable(spark, path, recursive=True):
            return []
        base = path.rstrip("/") + "/"
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
        names = set()
        for row in files.collect():
            rest = row["path"].split(base, 1)[-1]
            names.add(rest.split("/", 1)[0])
        return sorted(names)
    fs, jpath = handle
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def write_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> bool:
    """Run ``write(path)`` unless ``path`` already holds a completed write.

    Returns True when it wrote. Raises IncompleteOutputError for a folder an earlier run
    left unfinished, so the operator decides what happens to it.
    """
    if is_complete(spark, path):
        return False
    if exists(spark, path):
        raise IncompleteOutputError(f"{path} holds an unfinished write from an earlier run; move it aside or use a new output folder")
    write(path)
    return True


def saved_or_built(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table saved at ``path`` by an earlier run, or ``build()`` saved there now."""
    write_once(spark, path, lambda p: build().write.mode("errorifexists").parquet(p))
    return spark.read.parquet(path)


def attempt_path(base: str, batch_id: int) -> str:
    """A new folder for one attempt of one micro-batch."""
    return f"{base.rstrip('/')}/batch_id={int(batch_id)}/attempt=a{uuid.uuid4().hex}"


def completed_attempts(spark: SparkSession, base: str) -> dict[int, str]:
    """One completed attempt folder per batch id (the first in name order, so readers agree)."""
    chosen = {}
    for batch_dir in children(spark, base):
        if not batch_dir.startswith("batch_id="):
            continue
        batch_id = int(batch_dir.split("=", 1)[1])
        folder = f"{base.rstrip('/')}/{batch_dir}"
        done = sorted(a for a in children(spark, folder) if a.startswith("attempt=") and is_complete(spark, f"{folder}/{a}"))
        if done:
            chosen[batch_id] = f"{folder}/{done[0]}"
    return chosen


def read_batches(spark: SparkSession, base: str, schema, latest_only: bool = False) -> DataFrame:
    """Rows of one completed attempt per batch (or of the latest batch only)."""
    attempts = completed_attempts(spark, base)
    if latest_only and attempts:
        attempts = {max(attempts): attempts[max(attempts)]}
    if not attempts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[attempts[b] for b in sorted(attempts)])
