"""What an output folder was made from.

A restarted run keeps the outputs it finds, which is only right for the same inputs and
settings. Jobs that write therefore first record both in the folder, and refuse a folder that
was filled from others. The inputs are recorded as a manifest of all their files, so that a
part file that was added, removed or replaced in place is noticed and can be named.
"""

from __future__ import annotations

import functools
import hashlib
import inspect
import json
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagebox.errors import TriageError
from triagebox.sources.storage import hadoop_filesystem, is_complete, write_once

RECORD = "_settings"
MANIFEST = "_inputs"


class OutputMismatchError(TriageError):
    """An output folder holds results of other inputs or settings."""


def input_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file, length, modified: every file below a folder of tables. Contents are not read."""
    files, folder = hadoop_filesystem(spark, tables_dir)
    base = files.makeQualified(folder).toString().rstrip("/")
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tables_dir)
    relative = F.regexp_replace("path", f"^{re.escape(base)}/", "")
    return listed.select(relative.alias("file"), "length", F.unix_millis("modificationTime").alias("modified"))


def input_state(spark: SparkSession, tables_dir: str) -> str:
    """One value for names, lengths and change times of all files below a folder."""
    mark = F.xxhash64("file", "length", "modified").cast("decimal(38,0)")
    count, total = input_files(spark, tables_dir).agg(F.count(F.lit(1)), F.sum(mark)).first()
    return f"{count} files, {total}"


def changed_inputs(spark: SparkSession, tables_dir: str, out_dir: str, most: int = 10) -> list[str]:
    """Up to ``most`` files that were added, removed or replaced since ``out_dir`` was first written."""
    manifest = f"{out_dir.rstrip('/')}/{MANIFEST}"
    if not is_complete(spark, manifest):
        return []
    then, now = spark.read.parquet(manifest), input_files(spark, tables_dir)
    changed = then.exceptAll(now).union(now.exceptAll(then))
    return [row["file"] for row in changed.select("file").distinct().orderBy("file").limit(most).collect()]


def made_from(spark: SparkSession, out_dir: str) -> dict:
    """The inputs and settings an output folder was made from; empty for a folder no job has written."""
    files, folder = hadoop_filesystem(spark, f"{out_dir.rstrip('/')}/{RECORD}")
    known: dict = {}
    for status in files.listStatus(folder) if files.exists(folder) else ():
        stream = files.open(status.getPath())
        known |= json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        stream.close()
    return known


def claim(spark: SparkSession, out_dir: str, settings: dict) -> None:
    """Record ``settings`` in ``out_dir``; raise if a setting was recorded with another value."""
    files, folder = hadoop_filesystem(spark, f"{out_dir.rstrip('/')}/{RECORD}")
    known = made_from(spark, out_dir)
    if not known and files.exists(folder.getParent()) and len(files.listStatus(folder.getParent())):
        raise OutputMismatchError(f"{out_dir} holds files of unknown origin; use a new output folder")
    settings = json.loads(json.dumps(settings, sort_keys=True, default=str))
    other = {name: known[name] for name, value in settings.items() if name in known and known[name] != value}
    if other:
        raise OutputMismatchError(f"{out_dir} was written with other settings: {other}; use a new output folder")
    if settings.keys() - known.keys():
        text = json.dumps(settings, sort_keys=True)
        name = hashlib.sha256(text.encode()).hexdigest()[:16]
        stream = files.create(spark._jvm.org.apache.hadoop.fs.Path(folder, f"{name}.json"), True)
        stream.write(bytearray(text.encode()))
        stream.close()


def records_settings(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For jobs (spark, tables_dir, ..., out_dir): claim ``out_dir`` before any work starts."""
    signature = inspect.signature(job)

    @functools.wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        call = signature.bind(*args, **kwargs)
        call.apply_defaults()
        settings = dict(call.arguments)
        spark, tables_dir, out_dir = (settings.pop(name) for name in ("spark", "tables_dir", "out_dir"))
        if out_dir:
            plain = {k: sorted(v) if isinstance(v, (list, tuple, set)) else v for k, v in settings.items() if not callable(v)}
            try:
                claim(spark, out_dir, plain | {"tables_dir": tables_dir.rstrip("/"), "inputs": input_state(spark, tables_dir)})
            except OutputMismatchError as refused:
                files = changed_inputs(spark, tables_dir, out_dir)
                raise OutputMismatchError(f"{refused}; changed input files: {files}") if files else refused
            write_once(spark, f"{out_dir.rstrip('/')}/{MANIFEST}", lambda path: input_files(spark, tables_dir).write.parquet(path))
        return job(*args, **kwargs)

    return run
