"""How the wording of each source differs from that of the other sources in its language.

Term frequencies come from single-pass in-memory indexing. Each task counts terms in memory until a
block is full, then writes the block out as runs in term order, one for each hash shard. The runs of
a shard are merged with a heap, so its terms pass by one at a time with all their counts. Pairs of sources are compared
from a baseline, the difference they would have if neither used any term, which every term in use then corrects.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triagebox.llm.common import saved
from triagebox.sources.tables import read_table

LEAST_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
BLOCK_POSTINGS = 600_000  # different terms of each source a task holds before it writes a block
PAGE_TERMS = 4_096
MATRIX_CELLS = 2_000_000

# Letters stay, A to Z in lower case; so does every byte of a character beyond ASCII. The rest separates terms.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

# A page holds terms in order, joined by spaces. Term i is in docs[i] documents and used by the next widths[i] of ``places``.
PAGES = pa.schema({
    "shard": pa.int32(), "first": pa.binary(), "terms": pa.binary(), "docs": pa.list_(pa.int64()),
    "widths": pa.list_(pa.int32()), "places": pa.list_(pa.int32()), "counts": pa.list_(pa.int64()),
})
PAGES_DDL = "shard int, first binary, terms binary, docs array<bigint>, widths array<int>, places array<int>, counts array<bigint>"
TERMS = pa.schema({"lang": pa.string(), "term": pa.binary(), "places": pa.list_(pa.int32()), "counts": pa.list_(pa.int64())})
TERMS_DDL = "lang string, term binary, places array<int>, counts array<bigint>"


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


class Block:
    """Term counts of the texts read since the last block was written."""

    def __init__(self, langs: list[int]):
        self.langs = langs  # the number of each place's language
        self.counts: dict[int, Counter] = defaultdict(Counter)
        self.docs: dict[int, Counter] = defaultdict(Counter)
        self.postings = 0

    def add(self, place: int, terms: list[bytes]) -> None:
        counts = self.counts[place]
        self.postings -= len(counts)
        counts.update(terms)
        self.postings += len(counts)
        self.docs[self.langs[place]].update(set(terms))

    def pages(self, shards: int) -> Iterator[tuple]:
        """One run for each shard, in term order. The number of its language goes before a term, as equal words of two languages differ."""
        keys, docs, found = [], [], []
        for lang, terms in sorted(self.docs.items()):
            ordered, prefix = sorted(terms), b"%08x:" % lang
            index = dict(zip(ordered, range(len(keys), len(keys) + len(ordered))))
            keys += [prefix + term for term in ordered]
            docs += map(terms.__getitem__, ordered)
            for place, counts in self.counts.items():
                if self.langs[place] == lang:
                    found.append((np.fromiter(map(index.__getitem__, counts), np.int64), np.full(len(counts), place), np.fromiter(counts.values(), np.int64)))
        if not keys:
            return
        shard = np.fromiter(map(zlib.crc32, keys), np.int64) % shards
        order = np.argsort(shard, kind="stable")
        rank = np.empty(len(keys), np.int64)
        rank[order] = np.arange(len(keys))
        at, places, counts = map(np.concatenate, zip(*found))
        by_rank = np.argsort(rank[at], kind="stable")
        places, counts, widths = places[by_rank], counts[by_rank], np.bincount(rank[at], minlength=len(keys))
        ends, docs = np.cumsum(widths), np.array(docs)[order]
        bounds = np.searchsorted(shard[order], np.arange(shards + 1))
        for number in range(shards):
            for start in range(bounds[number], bounds[number + 1], PAGE_TERMS):
                part = slice(start, min(start + PAGE_TERMS, bounds[number + 1]))
                terms, uses = [keys[i] for i in order[part]], slice(ends[start] - widths[start], ends[part.stop - 1])
                yield number, terms[0], b" ".join(terms), docs[part], widths[part], places[uses], counts[uses]


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([] for _ in schema)
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)


def plain(value: pa.Scalar) -> int | bytes | list[int]:
    return value.values.to_numpy().tolist() if isinstance(value, pa.ListScalar) else value.as_py()


def runs_of(docs: DataFrame, groups: list[tuple[str, str]], shards: int, postings: int) -> DataFrame:
    """Pages of term counts for the groups (language, source) of ``docs``."""
    places = {group: place for place, group in enumerate(groups)}
    names = sorted({lang for lang, _ in groups})
    langs = [names.index(lang) for lang, _ in groups]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Block(langs)
        for batch in batches:
            for lang, source, text in zip(*(batch.column(name) for name in ("lang", "source", "text"))):
                block.add(places[lang.as_py(), source.as_py()], terms_of(text.as_py()))
                if block.postings >= postings:
                    yield as_batch(list(block.pages(shards)), PAGES)
                    block = Block(langs)
        yield as_batch(list(block.pages(shards)), PAGES)

    return docs.mapInArrow(index, PAGES_DDL)


def merged_terms(pages: Iterator[tuple], least: int) -> Iterator[tuple[bytes, Counter]]:
    """term, count by place: each term in ``least`` documents or more, once, from pages sorted by shard and first term.

    A heap holds the next term of every page begun. A term is complete when the next page starts beyond it.
    """
    heap, shard = [], None

    def finished(limit: bytes | None) -> Iterator[tuple[bytes, Counter]]:
        while heap and (limit is None or heap[0][0] < limit):
            term, documents, uses = heap[0][0], 0, []
            while heap and heap[0][0] == term:
                _, number, at, page = heap[0]
                terms, docs, starts, _, _ = page
                documents += docs[at]
                uses.append((page, at))
                if at + 1 < len(terms):
                    heapq.heapreplace(heap, (terms[at + 1], number, at + 1, page))
                else:
                    heapq.heappop(heap)
            if documents >= least:
                counts = Counter()
                for (_, _, starts, places, found), at in uses:
                    for i in range(starts[at], starts[at + 1]):
                        counts[places[i]] += found[i]
                yield term, counts

    for number, (page_shard, first, terms, docs, widths, places, counts) in enumerate(pages):
        yield from finished(first if page_shard == shard else None)
        shard = page_shard
        heapq.heappush(heap, (first, number, 0, (terms.split(b" "), docs, [0, *accumulate(widths)], places, counts)))
    yield from finished(None)


def term_counts(docs: DataFrame, groups: list[tuple[str, str]], least: int, shards: int, postings: int = BLOCK_POSTINGS) -> DataFrame:
    """lang, term, places, counts: every term in at least ``least`` documents of its language, with the groups that use it."""
    names = sorted({lang for lang, _ in groups})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (tuple(plain(column[i]) for column in batch.columns) for batch in batches for i in range(batch.num_rows))
        rows = []
        for key, counts in merged_terms(pages, least):
            lang, term = key.split(b":", 1)
            rows.append((names[int(lang, 16)], term, list(counts), list(counts.values())))
            if len(rows) == PAGE_TERMS:
                yield as_batch(rows, TERMS)
                rows = []
        yield as_batch(rows, TERMS)

    runs = runs_of(docs, groups, shards, postings)
    return runs.repartition("shard").sortWithinPartitions("shard", "first").mapInArrow(merge, TERMS_DDL)


def share(count: int, total: int, vocabulary: int) -> int:
    """A smoothed frequency in billionths."""
    return 1 + SCALE * (count + SMOOTHING) // (total + SMOOTHING * vocabulary)


def pair_corrections(terms: DataFrame, groups: list[tuple[str, str]], totals: dict[int, int], sizes: dict[str, int]) -> DataFrame:
    """a, b, correction: what the terms in use add to the difference of places a < b of one language.

    A term corrects a pair if at least one of the two uses it. Sums are kept for one language's places at a time
    and given out whenever they fill the memory set aside, so any number of sources fits.
    """
    members = defaultdict(list)
    for place, (lang, _) in enumerate(groups):
        members[lang].append(place)
    bases = {lang: np.array([share(0, totals[p], sizes[lang]) for p in places]) for lang, places in members.items() if sizes.get(lang)}
    inside = {place: i for places in members.values() for i, place in enumerate(places)}

    def given(sums: dict) -> Iterator[pa.RecordBatch]:
        for (lang, g), values in sums.items():
            used, places = np.flatnonzero(values), np.array(members[lang])
            a, b = np.minimum(places[g], places[used]), np.maximum(places[g], places[used])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(values[used], pa.int64())], ["a", "b", "correction"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, held = {}, 0
        for batch in batches:
            by_lang = defaultdict(list)
            for lang, places, counts in zip(*(batch.column(name) for name in ("lang", "places", "counts"))):
                by_lang[lang.as_py()].append((places.as_py(), counts.as_py()))
            for lang, rows in by_lang.items():
                base = bases[lang]
                step = max(1, MATRIX_CELLS // len(base))
                for start in range(0, len(rows), step):
                    part = rows[start : start + step]
                    shares, present = np.tile(base, (len(part), 1)), np.zeros((len(part), len(base)), bool)
                    for i, (places, counts) in enumerate(part):
                        at = [inside[p] for p in places]
                        shares[i, at] = [share(n, totals[p], sizes[lang]) for p, n in zip(places, counts)]
                        present[i, at] = True
                    for g in np.flatnonzero(present.any(axis=0)):
                        with_g = present[:, g]
                        change = np.abs(shares[with_g, g, None] - shares[with_g]) - np.abs(base[g] - base)
                        counted = ~present[with_g]
                        counted[:, g + 1 :] = True  # a term that both use corrects the pair once
                        if (lang, g) not in sums:
                            sums[lang, g], held = np.zeros(len(base), np.int64), held + len(base)
                        sums[lang, g] += np.where(counted, change, 0).sum(axis=0)
                        if held > MATRIX_CELLS:
                            yield from given(sums)
                            sums, held = {}, 0
        yield from given(sums)

    found = terms.select("lang", "places", "counts").mapInArrow(compare, "a int, b int, correction bigint")
    return found.groupBy("a", "b").agg(F.sum("correction").alias("correction"))


def typical_terms(terms: DataFrame, totals: dict[int, int], lang_totals: dict[str, int], sizes: dict[str, int]) -> DataFrame:
    """place, item, value: terms that a source uses more than its language does, and by how much."""

    def excess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lang, term, places, counts in zip(*(column.to_pylist() for column in batch.columns)):
                usual = share(sum(counts), lang_totals[lang], sizes[lang])
                found += [(p, term, value) for p, n in zip(places, counts) if (value := share(n, totals[p], sizes[lang]) - usual) > 0]
            yield as_batch(found, pa.schema({"place": pa.int32(), "item": pa.binary(), "value": pa.int64()}))

    found = terms.select("lang", "term", "places", "counts").mapInArrow(excess, "place int, item binary, value bigint")
    return found.withColumn("item", F.col("item").cast("string"))


def audit_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS, postings: int = BLOCK_POSTINGS) -> DataFrame:
    """lang, source, part, item, value, rank for every source of every language.

    Part 'pair' compares a source with each other source of its language: the summed differences of their
    smoothed term frequencies, in billionths. Part 'term' lists the terms the source uses most beyond its language,
    ``top_terms`` of them. Terms in fewer than ``least`` documents of the language are left out.

    Missing texts, languages and sources count as empty ones. Rows that repeat count each time. Equal values rank by
    item. A source without terms is compared too. An empty table gives an empty result. Other columns are ignored.

    The list of sources is held by every task: the result has a row for each pair of them, so it is short.
    """
    spark = docs.sparkSession
    empty = F.lit("")
    docs = docs.select(*(F.coalesce(name, empty).alias(name) for name in ("lang", "source")), F.coalesce("text", empty).cast("binary").alias("text"))
    groups = sorted(map(tuple, docs.select("lang", "source").distinct().collect()))
    # Merging is light work. More shards than this would only cut each block into slivers.
    shards = max(32, int(spark.conf.get("spark.sql.shuffle.partitions")) // 4)
    terms = saved(term_counts(docs, groups, least, shards, postings))

    sizes = {lang: n for lang, n in terms.groupBy("lang").count().collect()}
    used = terms.select(F.explode(F.arrays_zip("places", "counts")).alias("use")).groupBy("use.places").agg(F.sum("use.counts"))
    totals = dict.fromkeys(range(len(groups)), 0) | {place: n for place, n in used.collect()}
    lang_totals = defaultdict(int)
    for place, (lang, _) in enumerate(groups):
        lang_totals[lang] += totals[place]

    rows = [(p, lang, source, share(0, totals[p], sizes[lang]) if lang in sizes else 0, sizes.get(lang, 0)) for p, (lang, source) in enumerate(groups)]
    sources = spark.createDataFrame(rows, "place int, lang string, source string, base bigint, terms bigint")
    corrections = pair_corrections(terms, groups, totals, sizes)
    both_ways = corrections.unionByName(corrections.select(F.col("b").alias("a"), F.col("a").alias("b"), "correction"))
    others = sources.select(F.col("place").alias("b"), "lang", F.col("source").alias("item"), F.col("base").alias("other_base"))
    pairs = (
        sources.withColumnRenamed("place", "a").join(others, "lang").where("a <> b").join(both_ways, ["a", "b"], "left")
        .withColumn("value", F.col("terms") * F.abs(F.col("base") - F.col("other_base")) + F.coalesce("correction", F.lit(0)))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )
    best_first = Window.partitionBy("place").orderBy(F.desc("value"), "item")
    typical = typical_terms(terms, totals, dict(lang_totals), sizes).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top_terms)
    typical = typical.join(sources, "place").select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    return ranked.unionByName(typical)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of the corpus's sources."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
