"""Packing token sequences by minimum bin slack.

Documents are tokenised and only those longer than a sequence are cut. What is left to pack is
described by how many pieces there are of each length, at most one count per token position,
however large the corpus. On these counts each next sequence takes the longest remaining piece
and the combination of others that fills it best, found by a subset-sum over a bit set; the
same combination is repeated while its lengths last. The pieces are then numbered within their
length in the cluster and each looks up its sequence in that short plan.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from triagebox.llm.common import saved, with_running_total
from triagebox.sources.tables import read_table

CAPACITY = 1024
END_ID = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)
def encoding(folder: str) -> tiktoken.Encoding:
    """The byte-level vocabulary in ``folder``; it gives the ids of the tokenizers file of the same
    name in a fraction of its time."""
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=1)
def slow_encoding(folder: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(folder, TOKENIZER_FILE))


def token_ids(text: str, folder: str) -> np.ndarray:
    """The ids of a whole text. The fast encoder can't match white space of about a million characters in a row; the
    slow one gives the same ids and takes any text."""
    try:
        return encoding(folder).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(slow_encoding(folder).encode(text, add_special_tokens=False).ids)


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length, ids_crc32.

    A document's ids end with the end mark. Longer ones are cut into full pieces, of which the
    first may be shorter. ``tokenizer_dir`` must exist on every executor; by default each
    executor's TOKENIZER_DIR names it.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                ids = np.append(token_ids(text or "", folder), END_ID).astype("<u4")
                start, end = 0, len(ids) % capacity or capacity
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start, end = end, end + capacity
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECE_SCHEMA)


def fullest_mix(counts: dict[int, int], room: int) -> dict[int, int]:
    """Copies of each length whose sum comes closest to ``room`` without exceeding it."""
    reached, layers = 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        layers.append((length, reached))
        left, step = min(counts[length], room // length), 1
        while left:
            step = min(step, left)
            reached |= reached << (step * length)
            left -= step
            step *= 2
        reached &= (2 << room) - 1
        if reached >> room:
            break
    total, mix = reached.bit_length() - 1, {}
    for length, before in reversed(layers):
        while not before >> total & 1:
            total -= length
            mix[length] = mix.get(length, 0) + 1
    return mix


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """(sequences, copies of each length in one of them) until every piece is used."""
    counts, plan = {k: v for k, v in counts.items() if v}, []
    while counts:
        longest = max(counts)
        mix = fullest_mix({k: v - (k == longest) for k, v in counts.items()}, capacity - longest)
        mix[longest] = mix.get(longest, 0) + 1
        times = min(counts[length] // copies for length, copies in mix.items())
        for length, copies in mix.items():
            counts[length] -= times * copies
            if not counts[length]:
                del counts[length]
        plan.append((times, mix))
    return plan


def plan_table(plan: list[tuple[int, dict[int, int]]]) -> pd.DataFrame:
    """A row per length and combination, by length and ``first``, the number of the first piece
    of that length which the combination takes."""
    rows, used, sequence = [], {}, 0
    for times, mix in plan:
        offset = 0
        for length, copies in mix.items():
            rows.append((length, used.get(length, 0), copies, sequence, offset))
            used[length] = used.get(length, 0) + times * copies
            offset += copies * length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "copies", "sequence", "offset"]).sort_values(["length", "first"])


def pack(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id, offset for every piece.

    Missing and empty texts are an end mark alone. Repeated rows are packed once each. An empty
    table gives an empty result. Other columns of ``docs`` are ignored.
    """
    pieces = saved(token_pieces(docs, tokenizer_dir, capacity))
    counts = dict(pieces.groupBy("length").count().collect())  # one row per length, at most ``capacity``
    table = plan_table(packing_plan(counts, capacity))
    lengths = table["length"].to_numpy()
    begins = {int(length): (np.searchsorted(lengths, length), np.searchsorted(lengths, length, "right")) for length in set(lengths)}
    first, copies, sequence, offset = (table[c].to_numpy(np.int64) for c in ("first", "copies", "sequence", "offset"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            number, at = batch.pop("before").to_numpy(), np.zeros(len(batch), np.int64)
            for length, rows in batch.groupby("length").indices.items():
                a, b = begins[length]
                at[rows] = a + np.searchsorted(first[a:b], number[rows], "right") - 1
            nth = number - first[at]
            yield batch.assign(
                sequence_id=sequence[at] + nth // copies[at],
                offset=offset[at] + nth % copies[at] * batch["length"].to_numpy(),
                doc_id=batch["doc_id"].astype("Int64"),
            )

    numbered = with_running_total(pieces, "length", F.lit(1), ["doc_id", "piece"])
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return numbered.select(*columns, "before").mapInPandas(place, f"{PIECE_SCHEMA}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus packed into training sequences."""
    return pack(read_table(spark, tables_dir, "documents"))
