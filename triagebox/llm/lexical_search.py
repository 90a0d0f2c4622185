"""Exact ranked search of documents by the words of a set of questions.

A document is a vector of term impacts, a question one of term weights, and a score their inner product. Each
task reads its documents by falling vector length, in buckets. By the Cauchy-Schwarz inequality a bucket whose longest
vector can't reach a question's tenth-best score so far is passed over. In the others,
terms are added heaviest first, and documents drop out as soon as the terms left can't lift them far enough. The
rest are scored in full, in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triagebox.llm.common import saved
from triagebox.sources.tables import read_table

BEST = 10
BUCKET_ROWS = 1_024
BUCKET_CELLS = 4_000_000
STEP_TERMS = 8
ROUNDING = 1 + 1e-9  # keeps bounds in floating point from falling short
QUESTION_CHARS = 16_000_000  # questions searched at once; more are taken in several passes
NO_ID = (1 << 63) - 1

# Letters and digits stay, A to Z in lower case; so does every byte of a character beyond ASCII. The rest separates terms.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, length, terms, counts: how often each document holds the terms of ``vocabulary``, and its terms in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                terms.append(list(found))
                counts.append(list(found.values()))
            columns = [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id bigint, length bigint, terms array<int>, counts array<bigint>")


@dataclass
class Question:
    """Terms of one question, heaviest first, with whole weights (repeats included)."""

    terms: np.ndarray
    weights: np.ndarray
    scaled: np.ndarray  # the weights as coordinates of the vector whose length bounds the score

    @property
    def length(self) -> float:
        return float(np.sqrt((self.scaled**2).sum()))


def question(words: list[int], weights: list[int]) -> Question:
    """Coordinates are split so that both vectors carry the square root of a term's weight, which makes the bounds tight."""
    counts = sorted(Counter(words).items(), key=lambda use: (-weights[use[0]] * use[1] ** 2, use[0]))
    terms = np.array([term for term, _ in counts], np.int64)
    each, repeats = (np.array(values, np.int64) for values in ([weights[t] for t in terms], [n for _, n in counts]))
    return Question(terms, each * repeats, np.sqrt(each) * repeats)


class Bucket:
    """Documents of similar vector length as a matrix of impacts, a row for each term."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, terms: list[np.ndarray], impacts: list[np.ndarray], roots: np.ndarray):
        flat = np.concatenate(terms)
        used, rows = np.unique(flat, return_inverse=True)
        self.ids, self.lengths = ids, lengths
        self.place = np.full(len(roots), len(used))  # terms that no document here holds share an empty row
        self.place[used] = np.arange(len(used))
        self.impacts = np.zeros((len(used) + 1, len(ids)), np.int64)
        self.impacts[rows, np.repeat(np.arange(len(ids)), [len(t) for t in terms])] = np.concatenate(impacts)
        self.highest = self.impacts.max(axis=1)
        self.roots = roots

    def scores(self, asked: Question, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and exact scores of the documents that score ``least`` or more.

        Terms are added a few at a time. What the others could still add is bounded twice: by the highest impact of each
        in this bucket, and by the length that is left of both vectors.
        """
        rows = self.place[asked.terms]
        highest = asked.weights * self.highest[rows]
        able, total, left = np.arange(len(self.ids)), np.zeros(len(self.ids), np.int64), self.lengths**2 * ROUNDING
        for start in range(0, len(rows), STEP_TERMS):
            step, rest = slice(start, start + STEP_TERMS), slice(start + STEP_TERMS, None)
            held = self.impacts[np.ix_(rows[step], able)]
            total = total + asked.weights[step] @ held
            left = left - ((held * self.roots[asked.terms[step], None]) ** 2).sum(axis=0)
            more = np.minimum(highest[rest].sum(), np.sqrt(np.maximum(left, 0) * (asked.scaled[rest] ** 2).sum()) * ROUNDING)
            possible = total + more >= least
            able, total, left = able[possible], total[possible], left[possible]
        return able, total


class Search:
    """The best documents of each question among those seen so far."""

    def __init__(self, questions: list[Question], best: int):
        self.questions, self.best = questions, best
        self.reach = np.array([q.length for q in questions])
        self.least = np.ones(len(questions), np.int64)
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in questions]
        self.buckets_read = 0

    def read(self, bucket: Bucket) -> None:
        for q in np.flatnonzero(self.reach * bucket.lengths.max() * ROUNDING >= self.least):
            self.buckets_read += 1
            at, scores = bucket.scores(self.questions[q], self.least[q])
            if not len(at):
                continue
            scores, ids = np.concatenate([self.found[q][0], scores]), np.concatenate([self.found[q][1], bucket.ids[at]])
            first = np.lexsort((ids, -scores))[: self.best]
            self.found[q] = scores[first], ids[first]
            if len(first) == self.best:
                self.least[q] = scores[first[-1]]


def buckets_of(batch: pa.RecordBatch, roots: np.ndarray) -> Iterator[Bucket]:
    """A batch, sorted by falling length, cut into buckets that fit in memory."""
    ids, lengths = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("doc_id", "vector_length"))
    terms, impacts = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("terms", "impacts"))
    start = 0
    while start < len(ids):
        rows = min(BUCKET_ROWS, len(ids) - start)
        while rows > 1 and rows * min(len(roots), sum(map(len, terms[start : start + rows]))) > BUCKET_CELLS:
            rows //= 2
        part = slice(start, start + rows)
        yield Bucket(ids[part], lengths[part], list(terms[part]), list(impacts[part]), roots)
        start += rows


def with_impacts(vectors: DataFrame, roots: np.ndarray, count: int, length: int) -> DataFrame:
    """doc_id, terms, impacts, vector_length: longer documents need more occurrences for the same impact."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            impacts, norms = [], []
            for n, terms, counts in zip(*(batch.column(name).to_numpy(zero_copy_only=False) for name in ("length", "terms", "counts"))):
                relative = 25 + 75 * int(n) * count // length
                impacts.append(1_000_000_000 * counts // (1000 * counts + 8 * relative))
                norms.append(float(np.sqrt(((impacts[-1] * roots[terms]) ** 2).sum())))
            columns = [batch.column("doc_id"), batch.column("terms"), pa.array(impacts, pa.list_(pa.int64())), pa.array(norms, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "terms", "impacts", "vector_length"])

    return vectors.mapInArrow(weigh, "doc_id bigint, terms array<int>, impacts array<bigint>, vector_length double")


def search_block(docs: DataFrame, items: list[tuple[int, bytes]], best: int) -> DataFrame:
    """item_no, doc_id, score: the best documents of the numbered questions within each task, and so those of all."""
    split = [(number, terms_of(text)) for number, text in items]
    vocabulary = {term: place for place, term in enumerate(sorted({term for _, terms in split for term in terms}))}
    vectors = saved(term_vectors(docs, vocabulary))
    count, length = vectors.where("length > 0").agg(F.count(F.lit(1)), F.sum("length")).first()
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # a row for each question term
    weights = [math.floor(1000 * math.log((2 * count + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))]
    roots = np.sqrt(np.array(weights, float))
    asked = [(number, question([vocabulary[t] for t in terms], weights)) for number, terms in split if terms]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = Search([q for _, q in asked], best)
        for batch in batches:
            for bucket in buckets_of(batch, roots):
                state.read(bucket)
        for (number, _), (scores, ids) in zip(asked, state.found):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), number)), pa.array(ids), pa.array(scores)], ["item_no", "doc_id", "score"])

    longest_first = with_impacts(vectors.where("size(terms) > 0"), roots, count, length).sortWithinPartitions(F.desc("vector_length"))
    return longest_first.mapInArrow(search, "item_no bigint, doc_id bigint, score bigint")


def search_documents(docs: DataFrame, items: DataFrame, best: int = BEST, block_chars: int = QUESTION_CHARS) -> DataFrame:
    """item_id, rank, doc_id, score: for each of ``items`` (item_id, text) its ``best`` documents with a score above 0.

    Equal scores rank by doc_id, documents without an id last. Rows of ``docs`` that repeat are ranked each; items that
    repeat outright are asked once, and different texts under one id each get their own ranking. Missing texts hold no
    term: such items find nothing, such documents aren't found. An empty table gives an empty result. Other columns are ignored.

    The questions are sent to every task, ``block_chars`` characters of them at a time.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    items = items.where("text IS NOT NULL").select("item_id", "text").distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    items = saved(items.withColumns({"item_no": F.monotonically_increasing_id(), "block": F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))}))
    found = items.select("item_no", F.lit(None).cast("bigint").alias("doc_id"), F.lit(None).cast("bigint").alias("score")).limit(0)
    for block in range(blocks):
        asked = items.where(F.col("block") == block).select("item_no", F.col("text").cast("binary")).collect()
        found = found.union(search_block(docs, [(number, bytes(text)) for number, text in asked], best))
    best_first = Window.partitionBy("item_no").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= best)
    return ranked.join(items, "item_no").select("item_id", "rank", F.expr("nullif(doc_id, %d)" % NO_ID).alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of the corpus closest in wording to each benchmark item."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
