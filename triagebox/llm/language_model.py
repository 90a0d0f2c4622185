"""Scoring texts with a hierarchical Pitman-Yor language model trained on the corpus.

A token follows a word: the token before it. Every such word is a restaurant whose customers are
the tokens seen after it. Its tables are customers of a restaurant that all words with the same
class of ending share, the tables there are customers of one restaurant for all, and the tables
of that one draw from an even base. Seating is sampled by Gibbs sweeps, and a token's probability
is averaged over the sampled seatings.

Documents are read in blocks. A block sends each vocabulary bucket its distinct words and gets back
their numbers; then it sends the bucket of each token the words before it with their counts, and
gets back probabilities. No vocabulary is ever held by one task, and a frequent pair costs a bucket
one entry per block. Between sweeps, buckets exchange the tables of each word's restaurant; only the
totals of the shared restaurants pass through the driver.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagebox.llm.common import id_remainder, saved
from triagebox.sources.tables import read_table

CLASSES = 32  # of word endings
BLOCK_TOKENS = 1_000_000
WORD_DISCOUNT, WORD_STRENGTH = 0.8, 1.0  # of the restaurants of single words
DISCOUNT, STRENGTH = 0.8, 1.0  # of those of classes
PARENT_DISCOUNT, PARENT_STRENGTH = 0.6, 1.0
BURN_IN, SAMPLES = 2, 3
INNER_SWEEPS = 2
ONE_BY_ONE = 32  # customers of a dish seated singly; later ones in groups of a quarter of those seated
END = b""  # ends every document
ROWS = "bucket int, home int, data binary"
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def packed(*values) -> bytes:
    """Whole numbers must not be negative; they are stored in as few bytes as the largest needs."""
    small = [v.astype(np.min_scalar_type(v.max(initial=0))) if isinstance(v, np.ndarray) and v.dtype.kind in "iu" else v for v in values]
    return zstandard.compress(pickle.dumps(small, protocol=5))


def unpacked(data: bytes) -> list:
    return [v.astype(np.int64) if isinstance(v, np.ndarray) and v.dtype.kind == "u" else v for v in pickle.loads(zstandard.decompress(data))]


@contextmanager
def shuffles_dropped(spark: SparkSession):
    """Steps saved in here leave no shuffle files behind."""
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)


def tokens_of(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def class_of(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % CLASSES


def in_order(words: pa.Array, *before: np.ndarray) -> np.ndarray:
    """Where the words lie when sorted by the ``before`` columns and then by their bytes."""
    table = pa.table([*map(pa.array, before), words], [*map(str, range(len(before))), "word"])
    return pc.sort_indices(table, [(name, "ascending") for name in table.column_names]).to_numpy()


def block_rows(ids: list, held: list, texts: list[list[bytes]], buckets: int) -> Iterator[tuple[int, bytes]]:
    """The block's documents (bucket -1) and, for each bucket, its distinct words.

    Words lie by bucket, class and bytes, which is also the order of the numbers they get.
    """
    coded = pa.array([token for text in texts for token in text], pa.binary()).dictionary_encode()
    words = coded.dictionary.to_pylist()
    bucket = np.array([zlib.crc32(word) % buckets for word in words])
    order = in_order(coded.dictionary, bucket, np.array([class_of(word) for word in words]))
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    first = np.searchsorted(bucket[order], np.arange(buckets + 1))
    yield -1, packed(ids, held, np.array([len(text) for text in texts]), place[coded.indices.to_numpy()], first)
    for b in range(buckets):
        if first[b] < first[b + 1]:
            yield b, packed(b" ".join(words[i] for i in order[first[b] : first[b + 1]]))


def block_pairs(token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The block's distinct pairs, as places of the token and of the word before it, and each token's pair."""
    before = np.concatenate([token[-1:], token[:-1]])  # every document follows an end, and the last token is one
    size = int(token.max()) + 1
    pairs, pair = np.unique(token * size + before, return_inverse=True)
    return pairs // size, pairs % size, pair


def read_blocks(docs: DataFrame, held_out: Column, buckets: int) -> DataFrame:
    """block, bucket, data: the documents in blocks of about ``BLOCK_TOKENS`` tokens."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32

        def rows(ids, held, texts):
            bucket, data = zip(*block_rows(ids, held, texts, buckets), strict=True)
            return pa.RecordBatch.from_pydict({"block": pa.array([block] * len(data), pa.int64()), "bucket": pa.array(bucket, pa.int32()), "data": pa.array(data, pa.binary())})

        ids, held, texts, size = [], [], [], 0
        for batch in batches:
            for doc_id, text, out in zip(*batch.columns, strict=True):
                ids.append(doc_id.as_py())
                held.append(out.as_py())
                texts.append(tokens_of(text.as_py() or b""))
                size += len(texts[-1])
                if size >= BLOCK_TOKENS:
                    yield rows(ids, held, texts)
                    ids, held, texts, size = [], [], [], 0
                    block += 1
        if ids:
            yield rows(ids, held, texts)

    columns = docs.select("doc_id", F.col("text").cast("binary"), held_out.alias("held_out"))
    return columns.mapInArrow(read, "block long, bucket int, data binary")


def number_words(rows: pd.DataFrame) -> pd.DataFrame:
    """One bucket's words get numbers that hold their bucket and class; every block gets those of its own words."""
    parts = [unpacked(data)[0].split(b" ") for data in rows["data"]]
    coded = pa.array([word for part in parts for word in part], pa.binary()).dictionary_encode()
    kind = np.array([class_of(word) for word in coded.dictionary.to_pylist()])
    order = in_order(coded.dictionary, kind)
    number = np.empty(len(kind), np.int64)
    ranked = kind[order]
    number[order] = (int(rows["bucket"].iloc[0]) * CLASSES + ranked << 32) + np.arange(len(kind)) - np.searchsorted(ranked, ranked)
    own = np.split(number[coded.indices.to_numpy()], np.cumsum([len(part) for part in parts])[:-1])
    return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "data": [packed(part >> 32, part & 0xFFFFFFFF) for part in own]})


def numbers(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return (high << 32) + low


def pair_rows(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """For each bucket, the block's pairs whose token is there: the tokens, how many words each follows, these words, and counts."""
    _, held, lengths, place, first = unpacked(block["data"].iloc[0])
    high, low = (np.concatenate(part) for part in zip(*map(unpacked, answers.sort_values("bucket")["data"]), strict=True))
    token, before, pair = block_pairs(place)
    count = np.bincount(pair, np.repeat(~np.array(held, bool), lengths), len(token)).astype(np.int64)
    follows, out = np.bincount(token), []
    for b in np.flatnonzero(np.diff(first)):
        words, own = slice(first[b], first[b + 1]), slice(*np.searchsorted(token, first[b : b + 2]))
        out.append((b, packed(high[words], low[words], follows[words], high[before[own]], low[before[own]], count[own])))
    bucket, data = zip(*out, strict=True)
    return pd.DataFrame({"block": block["block"].iloc[0], "bucket": bucket, "data": data})


def merge_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """One bucket's pairs with their counts in the corpus, the words before them, and where each block's pairs lie among them."""
    tokens, befores, counts = [], [], []
    for data in rows["data"]:
        high, low, follows, before_high, before_low, count = unpacked(data)
        tokens.append(np.repeat(numbers(high, low), follows))
        befores.append(numbers(before_high, before_low))
        counts.append(count)
    ends = np.cumsum([len(count) for count in counts])[:-1]
    token = np.unique(np.concatenate(tokens), return_inverse=True)[1]
    words, before = np.unique(np.concatenate(befores), return_inverse=True)
    pairs, at = np.unique(token * len(words) + before, return_inverse=True)
    count = np.bincount(at, np.concatenate(counts), len(pairs)).astype(np.int64)
    # A block's pairs lie in the same order as the bucket's, so steps say where they are.
    places = [(block, packed(np.diff(part, prepend=0))) for block, part in zip(rows["block"], np.split(at, ends), strict=True)]
    table = packed(np.bincount(pairs // len(words)), pairs % len(words), count, words >> 32, words & 0xFFFFFFFF)
    return pd.DataFrame({"bucket": [rows["bucket"].iloc[0]], "counts": [table], "places": [pickle.dumps(places)]})


def seat(customers: np.ndarray, fresh: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Tables taken by each dish's customers; ``fresh`` is the weight of opening another table."""
    tables = np.minimum(customers, 1).astype(float)
    seated, at = 1, np.flatnonzero(customers > 1)
    while len(at):
        group = np.minimum(1 if seated < ONE_BY_ONE else seated // 4, customers[at] - seated)
        tables[at] += draw.binomial(group, fresh[at] / (fresh[at] + seated - discount * tables[at]))
        seated += 1 if seated < ONE_BY_ONE else seated // 4
        at = at[customers[at] > seated]
    return tables


class Pairs:
    """A bucket's pairs: ``token``, ``before`` (a place in ``words``), ``count``, and ``group``, the pair of token and class."""

    def __init__(self, data: bytes):
        follows, self.before, self.count, high, low = unpacked(data)
        self.words, self.home = numbers(high, low), high // CLASSES
        self.token = np.repeat(np.arange(len(follows)), follows)
        groups, self.group = np.unique(self.token * CLASSES + (high % CLASSES)[self.before], return_inverse=True)
        self.group_token, self.group_class = groups // CLASSES, groups % CLASSES
        self.known = np.bincount(self.token, self.count).astype(np.int64)


class Totals:
    """What the shared restaurants need to know of the whole corpus: customers and tables by class, tables of
    the restaurant for all, and the numbers of distinct tokens and of all tokens."""

    def __init__(self, customers: np.ndarray, tables: np.ndarray, parent_tables: float, kinds: int, size: int):
        self.customers, self.kinds, self.size = customers, kinds, size
        self.fresh = STRENGTH + DISCOUNT * tables
        self.parent_fresh = (PARENT_STRENGTH + PARENT_DISCOUNT * parent_tables) / (kinds + 1)
        self.parent_size = PARENT_STRENGTH + tables.sum()

    def sample(self, pairs: Pairs, word_tables: np.ndarray, seed: int):
        """Tables by pair, customers and tables by group, tables by token in the restaurant for all, and each
        pair's weight of opening a table."""
        draw = np.random.default_rng(seed)
        fresh = (WORD_STRENGTH + WORD_DISCOUNT * word_tables)[pairs.before]
        tables = np.minimum(pairs.count, 1)
        group_tables = np.minimum(np.bincount(pairs.group, tables), 1)
        for _ in range(INNER_SWEEPS):
            guests = np.bincount(pairs.group_token, group_tables).astype(np.int64)
            parent = seat(guests, np.full(len(guests), self.parent_fresh), PARENT_DISCOUNT, draw)
            chance = (guests - PARENT_DISCOUNT * parent + self.parent_fresh) / self.parent_size
            customers = np.bincount(pairs.group, tables).astype(np.int64)
            group_fresh = self.fresh[pairs.group_class] * chance[pairs.group_token]
            group_tables = seat(customers, group_fresh, DISCOUNT, draw)
            group_chance = (customers - DISCOUNT * group_tables + group_fresh) / (STRENGTH + self.customers[pairs.group_class])
            opening = fresh * group_chance[pairs.group]
            tables = seat(pairs.count, opening, WORD_DISCOUNT, draw)
        return tables, customers, group_tables, parent, opening


def add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums over all buckets, for home -1 of the shared restaurants, else of the words at home there, sent back to each bucket."""
    parts = [unpacked(data) for data in rows["data"]]
    if rows["home"].iloc[0] < 0:
        return pd.DataFrame({"bucket": [-1], "home": [-1], "data": [packed(np.sum([part[0] for part in parts], axis=0))]})
    word = np.unique(np.concatenate([numbers(*part[:2]) for part in parts]), return_inverse=True)[1]
    sums = [np.bincount(word, np.concatenate(values)).astype(np.int64)[word] for values in list(zip(*parts, strict=True))[2:]]
    ends = np.cumsum([len(part[0]) for part in parts])[:-1]
    data = [packed(*own) for own in zip(*(np.split(values, ends) for values in sums), strict=True)]
    return pd.DataFrame({"bucket": rows["bucket"], "home": rows["home"], "data": data})


def word_sums(rows: pd.DataFrame) -> list[np.ndarray]:
    """What ``add_up`` sent to a bucket, in the order of its words."""
    return [np.concatenate(part) for part in zip(*map(unpacked, rows.sort_values("home")["data"]), strict=True)]


def sweep(vocabulary: DataFrame, last: DataFrame | None, totals: Totals | None, seed: int) -> tuple[DataFrame, Totals]:
    """Seat every token anew given the last sums and totals, and add up the new ones.

    The first sweep seats each pair at one table and also counts the customers of every word.
    """

    def rows(bucket: int, data: bytes, sums: pd.DataFrame | None) -> pd.DataFrame:
        pairs = Pairs(data)
        if sums is None:
            tables = np.minimum(pairs.count, 1)
            customers = np.bincount(pairs.group, tables)
            group_tables, parent, values = np.minimum(customers, 1), pairs.known > 0, [tables, pairs.count]
        else:
            tables, customers, group_tables, parent, _ = totals.sample(pairs, word_sums(sums)[0], seed * 1_000_003 + bucket)
            values = [tables]
        by_class = [np.bincount(pairs.group_class, x, CLASSES) for x in (customers, group_tables)]
        out = [(-1, packed(np.concatenate([[(pairs.known > 0).sum(), parent.sum(), pairs.count.sum()], *by_class]).astype(float)))]
        columns = [pairs.words >> 32, pairs.words & 0xFFFFFFFF, *(np.bincount(pairs.before, x).astype(np.int64) for x in values)]
        homes, first = np.unique(pairs.home, return_index=True)
        for home, low, high in zip(homes, first, [*first[1:], len(pairs.words)], strict=True):
            out.append((home, packed(*(column[low:high] for column in columns))))
        home, data = zip(*out, strict=True)
        return pd.DataFrame({"bucket": bucket, "home": home, "data": data})

    def first_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for bucket, data in zip(batch["bucket"], batch["counts"], strict=True):
                yield rows(bucket, data, None)

    counts = vocabulary.select("bucket", "counts")
    if last is None:
        seated = counts.mapInPandas(first_rows, ROWS)
    else:
        again = lambda own, sums: rows(int(own["bucket"].iloc[0]), own["counts"].iloc[0], sums)
        seated = counts.groupBy("bucket").cogroup(last.where("bucket >= 0").groupBy("bucket")).applyInPandas(again, ROWS)
    sums = saved(seated.groupBy("home").applyInPandas(add_up, ROWS))
    row = sums.where("bucket < 0").first()
    total = unpacked(bytes(row["data"]))[0] if row else np.zeros(3 + 2 * CLASSES)
    return sums, Totals(total[3 : 3 + CLASSES], total[3 + CLASSES :], total[1], int(total[0]), int(total[2]))


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score for every row of ``docs``.

    The model learns from rows where ``held_out`` is false. ``score`` is its log10 probability of the
    text, ``base_score`` that of add-one smoothed token counts. A missing text counts as empty and has
    the end token alone. Repeated rows count as often as they occur. Without training rows all tokens
    are unknown. An empty table gives an empty result. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with shuffles_dropped(spark):
        blocks = saved(read_blocks(docs, held_out, buckets))
        texts, schema = blocks.where("bucket = -1"), "block long, bucket int, data binary"
        numbered = blocks.where("bucket >= 0").groupBy("bucket").applyInPandas(number_words, schema)
        sent = texts.groupBy("block").cogroup(numbered.groupBy("block")).applyInPandas(pair_rows, schema)
        vocabulary = saved(sent.groupBy("bucket").applyInPandas(merge_bucket, "bucket int, counts binary, places binary"))
        first, totals = sweep(vocabulary, None, None, 0)
        last, samples, sums = first, [], first.withColumn("sample", F.lit(-1))
        for number in range(1, BURN_IN + SAMPLES):
            last, totals = sweep(vocabulary, last, totals, number)
            if number >= BURN_IN:
                sums = sums.union(last.withColumn("sample", F.lit(len(samples))))
                samples.append(totals)
    size, kinds = totals.size, totals.kinds

    def answer(own: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        bucket, pairs = int(own["bucket"].iloc[0]), Pairs(own["counts"].iloc[0])
        customers, chance = word_sums(sums[sums["sample"] < 0])[1][pairs.before], 0.0
        for i, sample in enumerate(samples):
            tables, *_, opening = sample.sample(pairs, word_sums(sums[sums["sample"] == i])[0], (i + 1) * 7_368_787 + bucket)
            chance = chance + (pairs.count - WORD_DISCOUNT * tables + opening) / (WORD_STRENGTH + customers) / len(samples)
        chance, rows = np.log10(chance).astype(np.float32), []
        for block, steps in pickle.loads(own["places"].iloc[0]):
            at = np.cumsum(unpacked(steps)[0])
            token = pairs.token[at]
            rows.append((block, bucket, packed(chance[at], pairs.known[token[np.diff(token, prepend=-1) > 0]])))
        return pd.DataFrame(rows, columns=["block", "bucket", "data"])

    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        ids, held, lengths, token, _ = unpacked(block["data"].iloc[0])
        chance, known = (np.concatenate(part) for part in zip(*map(unpacked, answers.sort_values("bucket")["data"]), strict=True))
        count, pair, starts = known[token], block_pairs(token)[2], np.concatenate([[0], np.cumsum(lengths)[:-1]])
        by_text = lambda values: np.add.reduceat(values, starts)
        return pd.DataFrame({
            "doc_id": pd.array(ids, "Int64"),
            "held_out": held,
            "n_tokens": lengths,
            "n_known": by_text((count > 0).astype(np.int64)),
            "train_tokens": size,
            "base_score": by_text(np.log10(count + 1.0)) - lengths * math.log10(size + kinds + 1),
            "score": by_text(chance[pair].astype(float)),
        })

    result = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    own = vocabulary.groupBy("bucket").cogroup(sums.where("bucket >= 0").groupBy("bucket"))
    answers = own.applyInPandas(answer, schema)
    return blocks.where("bucket = -1").groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, result)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of the corpus, a seventh of which is held out."""
    return score_texts(read_table(spark, tables_dir, "documents"), id_remainder("doc_id", 7) == 2)
