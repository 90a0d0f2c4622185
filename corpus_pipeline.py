"""From raw documents to packed training sequences.

Every stage takes all documents the one before it kept and gives documents with the same columns;
the last gives packed sequences. ``run`` writes each stage's result to the shared checkpoint
folder and reads it back, so a lost executor never sends the work back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triagebox.llm.exact_copies import drop_copies
from triagebox.llm.mixing import apply_mix
from triagebox.llm.near_copies import drop_near_copies
from triagebox.llm.packing import pack
from triagebox.llm.toxicity import drop_toxic
from triagebox.session import scratch_path
from triagebox.sources.storage import hadoop_filesystem
from triagebox.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return apply_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``. Intermediate results are removed once used."""
    docs, used = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if used:
            files, folder = hadoop_filesystem(spark, used)
            files.delete(folder, True)
        used = path
    return docs
