"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

A text's fingerprint has the bits that most of its shingles' hashes have. Two fingerprints link
when few bits differ. To find every such pair without comparing all, fingerprints are grouped
by what a mask leaves of them, once for each of a set of masks built so that any few differing
bits are blanked out together by at least one mask: that pair then shares a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagebox.llm.common import chosen_rows, saved, text_digest
from triagebox.llm.components import connected_components
from triagebox.sources.tables import read_table

SHINGLE_WORDS = 4
RADIUS = 4  # most bits in which linked fingerprints differ
HASH_SEED = 42
BITS = 64
MANY_LINKS = 1_000_000  # links held before they are thinned to a spanning set


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text; 0 for a text without words."""
    words = text.lower().split()  # both know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], ">u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 100_000):  # bounds the unpacked bits of a very long text
        ones += np.unpackbits(hashes[at : at + 100_000].view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fp, text_sha256 for every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py() or b"", shingle_words) for text in batch.column("text")]
            columns = [batch.column("doc_id"), pa.array(values, pa.int64()), batch.column("text_sha256")]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "fp", "text_sha256"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), text_digest().alias("text_sha256"))
    return rows.mapInArrow(compute, "doc_id long, fp long, text_sha256 string")


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Masks (signed 64-bit) such that any ``radius`` bits are all zero in one of them.

    Every bit has a vector of radius + 1 binary digits, every mask a non-zero one, and a mask keeps
    the bits whose vector has an odd product with its own. Some non-zero vector is orthogonal to
    any ``radius`` others, so one mask keeps none of these bits.
    """
    size = 2 ** (radius + 1) - 1
    masks = [sum(1 << bit for bit in range(BITS) if ((bit % size + 1) & own).bit_count() % 2) for own in range(1, size + 1)]
    return [mask - (mask >> 63 << 64) for mask in masks]


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every node to the smallest of its component: as connected, but never more links than nodes."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        for side in (left, right, label[left], label[right]):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def links_in_groups(group: np.ndarray, fp: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows that share a group and differ in at most ``radius`` bits. Rows lie by group.

    Compares each row with the next of its group, then the one after it, and so on, for all groups at once.
    """
    a, b, bits = np.empty(0, np.int64), np.empty(0, np.int64), fp.view(np.uint64)
    lag, at = 1, np.flatnonzero(group[1:] == group[:-1])
    while len(at):
        near = at[np.bitwise_count(bits[at] ^ bits[at + lag]) <= radius]
        a, b = np.concatenate([a, fp[near]]), np.concatenate([b, fp[near + lag]])
        if len(a) > MANY_LINKS:
            a, b = spanning(a, b)
        lag += 1
        at = at[at + lag < len(fp)]
        at = at[group[at] == group[at + lag]]
    return spanning(a, b)


def similar_fingerprints(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """a, b: links that connect all fingerprints which differ in at most ``radius`` bits.

    ``distinct`` has a row (fp) per fingerprint. Equal texts count once here, so a group only
    holds different fingerprints that agree in about half of their bits.
    """
    masked = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("rest")) for i, m in enumerate(covering_masks(radius))))
    grouped = distinct.select("fp", F.explode(masked).alias("g")).select("g.mask", "g.rest", "fp")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((3, 0), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            mask, rest, fp = rows
            group = np.concatenate([[0], np.cumsum((mask[1:] != mask[:-1]) | (rest[1:] != rest[:-1]))])[: len(fp)]
            a, b = links_in_groups(group, fp, radius)
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            rows = np.concatenate([kept, np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns], np.int64)], axis=1)
            if not rows.size:
                continue
            same = (rows[0] == rows[0, -1]) & (rows[1] == rows[1, -1])
            first = int(np.argmax(same))  # the last group may go on in the next batch
            kept = rows[:, first:]
            if first:
                yield links(rows[:, :first])
        yield links(kept)

    by_group = grouped.repartition("mask", "rest").sortWithinPartitions("mask", "rest", "fp")
    return by_group.mapInArrow(compare, "a long, b long")


def find_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint, component_id, component, text_sha256 for every row of ``docs``.

    ``component`` numbers the groups that links connect; ``component_id`` is the smallest doc_id in the
    row's group, missing if no row there has one. Missing, empty and blank texts have fingerprint zero
    and link like any other. Texts link by their fingerprints alone, so ids may repeat or be missing.
    An empty table gives an empty result. Other columns of ``docs`` are ignored.
    """
    prints = saved(fingerprints(docs, shingle_words))
    distinct = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("least")))
    components = connected_components(similar_fingerprints(distinct.select("fp"), radius))
    grouped = saved(
        distinct.join(components, distinct["fp"] == components["node"], "left").select("fp", "least", F.coalesce("component", "fp").alias("component"))
    )
    labels = saved(grouped.join(grouped.groupBy("component").agg(F.min("least").alias("component_id")), "component").drop("least"))
    # Both sides are plain tables here, so adaptive execution can split a fingerprint with very many rows.
    digits = F.lpad(F.lower(F.hex("fp")), 16, "0")
    return prints.join(labels, "fp").select("doc_id", digits.alias("fingerprint"), "component_id", "component", "text_sha256")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near copies: the one with the smallest id.

    Where several texts of a group share that id, the one with the smallest hash stays. A row
    without an id stays only where no row of its group has one.
    """
    texts = saved(find_near_copies(docs).groupBy("doc_id", "text_sha256", "component").count())
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "text_sha256")
    first = texts.groupBy("component").agg(F.min(place).alias("first"))
    return chosen_rows(docs, texts.join(first, "component").withColumn("kept", place.eqNullSafe(F.col("first"))))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The groups of near copies in the corpus."""
    return find_near_copies(read_table(spark, tables_dir, "documents"))
