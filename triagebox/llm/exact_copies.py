"""Exact deduplication by chunk recipes.

Each text is cut into chunks at places its own content decides (sentence and line ends), so
equal passages give equal chunks. A chunk's identifier is verified against the chunk's
content: every distinct chunk moves once for that check. After it, texts are compared by
their ordered lists of identifiers, and no long text moves again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagebox.llm.common import chosen_rows, saved
from triagebox.sources.tables import read_table

LEAST_CHARS = 512
MOST_CHARS = 8192


def chunks_of(text: Column, least: int = LEAST_CHARS, most: int = MOST_CHARS) -> Column:
    """The text in order, cut after the first sentence or line end past ``least`` characters, or
    after ``most`` characters where there is none."""
    pattern = rf"(?s).{{{least},{most - 1}}}?[.!?\n]|.{{1,{most}}}"
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def identifier(chunk: Column, attempt: int) -> Column:
    """128 bits from two differently seeded hashes."""
    return F.array(F.xxhash64(F.lit(2 * attempt), chunk), F.xxhash64(F.lit(2 * attempt + 1), chunk))


def verified_attempt(docs: DataFrame, identify=identifier) -> int:
    """The first seeding for which no two different chunks of the corpus share an identifier."""
    attempt = 0
    while True:
        chunk = docs.select(F.explode(chunks_of(F.col("text"))).alias("chunk"))
        distinct = chunk.select(identify(F.col("chunk"), attempt).alias("id"), "chunk").distinct()
        if distinct.groupBy("id").count().where("count > 1").isEmpty():
            return attempt
        attempt += 1


def find_copies(docs: DataFrame, identify=identifier) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256 for every row of ``docs``.

    Texts are equal when identical; a missing text counts as empty. Of each group the row with
    the largest doc_id stays; a row without an id stays only in a group where no row has one.
    Rows that repeat an id and its text outright share the same answer. An empty table gives an
    empty result. Other columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    attempt = verified_attempt(docs, identify)
    recipe = F.flatten(F.transform(chunks_of(F.col("text")), lambda chunk: identify(chunk, attempt)))
    recipes = saved(docs.select("doc_id", recipe.alias("recipe"), F.sha2("text", 256).alias("text_sha256")))
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    copied = saved(groups.where("group_size > 1"))
    # Both sides are plain tables here, so adaptive execution can split a recipe with very many rows.
    return recipes.join(copied, "recipe", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.when(F.col("group_size").isNull(), True).otherwise(F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each different text: the one with the largest id.

    A missing text counts as empty. A row without an id stays only where no copy has one.
    """
    decided = find_copies(docs).groupBy("doc_id", "text_sha256").agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("count"))
    return chosen_rows(docs, decided)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact copies of the corpus and the document that stays of each group."""
    return find_copies(read_table(spark, tables_dir, "documents"))
