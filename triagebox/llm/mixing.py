"""Mixing the sources of a corpus to target weights.

Every source gets a target number of words. The mix is dealt out in equal blocks of words:
Sainte-Laguë apportionment gives each next block to the source with the highest quotient
``target / (blocks so far + 1/2)``, which keeps every prefix of the mix in proportion and gives
whole quotas per shard. A source's blocks are then taken from its documents in a seeded order,
starting over when the source runs out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triagebox.llm.common import WORD_PATTERN, saved, with_running_total
from triagebox.operators.ordering import ordered_index
from triagebox.sources.tables import read_table

WEIGHTS = (5, 2, 1)  # of the sources in code-point order, repeating
MAX_REPEATS = 3
BLOCK_WORDS = 16  # the work does not depend on the block size, only how closely targets are met
SHARDS = 8


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source, size: words of each text (0 for a missing one)."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", words.alias("size"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """source, place, source_size, target: the words each source should give to the mix.

    The targets share the corpus's words by weight. None exceeds ``max_repeats`` times its
    source; what it cannot take is shared among the others by weight, until none is above.
    Sources rank by code point, a missing source last.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = ordered_index(totals, [F.col("source").isNull(), F.col("source")], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = saved(ranked.withColumns({"_weight": weight, "_most": F.col("source_size") * max_repeats}))

    level = 0.0  # words per unit of weight; rises while more sources reach their limit
    while True:
        full = F.col("_weight") * level >= F.col("_most")
        row = ranked.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(full, F.col("_most"))).alias("fixed"),
            F.sum(F.when(~full, F.col("_weight"))).alias("open"),
        ).first()
        if not row["open"]:
            break
        higher = (row["words"] - (row["fixed"] or 0)) / row["open"]
        if higher <= level:
            break
        level = higher
    target = F.least(F.col("_weight") * F.lit(level), F.col("_most")).cast("double")
    return ranked.select("source", "place", "source_size", target.alias("target"))


def shard_quotas(targets: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS) -> DataFrame:
    """source, shard (from 1), quota: whole blocks each source gives to each shard.

    Sainte-Laguë seats of a growing house: the first s shards together hold the s-th share of
    all blocks, apportioned by highest quotient. Only quotients near the cut-off can be in
    doubt, at most about two for each source, so only these are listed and ranked.
    """
    total, sources = targets.agg(F.sum("target"), F.count(F.lit(1))).first()
    total, slack = total or 0.0, (sources or 0) / 2
    blocks = round(total / block_words)
    houses = targets.select("*", F.explode(F.sequence(F.lit(1), F.lit(shards))).alias("shard")).withColumn(
        "_house", F.floor(F.col("shard") * F.lit(blocks) / shards)
    )
    share = F.col("target") / F.lit(total or 1.0)
    sure = F.floor(share * F.greatest(F.col("_house") - slack, F.lit(0.0)) + 0.5)
    most = F.floor(share * (F.col("_house") + slack) + 0.5)
    houses = houses.withColumns({"_sure": sure, "_most": F.when(F.col("target") > 0, most).otherwise(sure)})
    left = houses.groupBy("shard").agg((F.first("_house") - F.sum("_sure")).alias("_left"))
    seats = (
        houses.where("_most > _sure")
        .select("shard", "place", "target", F.explode(F.sequence(F.col("_sure"), F.col("_most") - 1)).alias("_seat"))
        .withColumn("_quotient", F.col("target") / (F.col("_seat") + 0.5))
    )
    best_first = Window.partitionBy("shard").orderBy(F.desc("_quotient"), "place", "_seat")
    won = (
        seats.withColumn("_rank", F.row_number().over(best_first))
        .join(left, "shard")
        .where("_rank <= _left")
        .groupBy("shard", "place")
        .agg(F.count(F.lit(1)).alias("_won"))
    )
    upto = houses.join(won, ["shard", "place"], "left").select(
        "source", "place", "shard", (F.col("_sure") + F.coalesce("_won", F.lit(0))).cast("long").alias("_upto")
    )
    before = F.lag("_upto", 1, 0).over(Window.partitionBy("place").orderBy("shard"))
    return upto.select("source", "place", "shard", (F.col("_upto") - before).alias("quota"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shards: int = SHARDS,
) -> DataFrame:
    """doc_id, source, size, source_size, target, taken for every row of ``docs``.

    ``taken`` counts the words the mix takes from the document, repeats included, and never
    exceeds ``max_repeats`` times its size. Texts that are missing or hold no word take 0. A
    missing source is a source of its own. Rows with the same id are told apart by size only
    where order matters, so repeated rows may share a place in the order but lose no words.
    An empty table gives an empty result. Other columns of ``docs`` are ignored.
    """
    sizes = saved(document_sizes(docs))
    targets = source_targets(sizes, weights, max_repeats)
    quotas = shard_quotas(targets, block_words, shards).groupBy("place").agg(F.sum("quota").alias("_blocks"))
    plan = saved(
        targets.join(quotas, "place").select(
            source_key("source").alias("_source"),
            "source_size",
            "target",
            F.least(F.col("_blocks") * block_words, F.col("source_size") * max_repeats).alias("_words"),
        )
    )
    placed = with_running_total(sizes.withColumn("_source", source_key("source")), "_source", F.col("size"), ["doc_id", "size"])
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("_words") / F.col("source_size"))).otherwise(0)
    rest = F.col("_words") - rounds * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("before") + F.col("size"), rest) - F.col("before"))
    return placed.join(plan, "_source").select(
        "doc_id", "source", "size", "source_size", "target", (rounds * F.col("size") + part).cast("long").alias("taken")
    )


def source_key(source: str):
    """A key that is never null and keeps a missing source apart from every name."""
    return F.when(F.col(source).isNull(), "-").otherwise(F.concat(F.lit("+"), F.col(source)))


def apply_mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, parts rounded to whole documents."""
    mix = mix_sources(docs).where("size > 0").select("doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("_times"))
    chosen = mix.where("_times > 0").groupBy("doc_id").agg(F.max("_times").alias("_times"))
    columns = [F.col(f"d.{quoted(c)}") for c in docs.columns]
    joined = docs.alias("d").join(chosen.alias("m"), F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")))
    return joined.select(*columns, F.explode(F.array_repeat(F.lit(0), F.col("m._times"))).alias("_copy")).drop("_copy")


def quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document of the corpus."""
    return mix_sources(read_table(spark, tables_dir, "documents")).drop("source")
