"""Mixing, packing, exact and near copies against brute-force versions."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from corpora import documents, odd_rows, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from triagebox.llm import exact_copies, language_model, mixing, near_copies, packing, personal_data, quality, toxicity, vector_search

ROWS = odd_rows()
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS).cache()


def test_mix_meets_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    size = {i: len(WORD.findall(text or "")) for i, text, _ in ROWS}
    assert {r["doc_id"]: r["size"] for r in rows} == size and len(rows) == len(ROWS)
    taken, target, total = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        total[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    for source, wanted in target.items():
        assert wanted <= 3 * total[source] + 1e-6
        assert abs(taken[source] - wanted) <= 2 * mixing.BLOCK_WORDS
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str)


def test_targets_share_all_words_by_weight(spark):
    """Sources above three times their size give the excess to the others, again by weight."""
    for words in ([900, 40, 700, 5, 300], [10, 10, 10, 10], [1, 500, 3, 800, 20, 0]):
        names = ["a", "b", "é", "\U0001f600", None][: len(words)] if len(words) < 6 else ["B", "a", "b", "é", "\uffee", None]
        weight = [(5, 2, 1)[i % 3] for i in range(len(words))]
        full: set[int] = set()
        while True:
            left = sum(words) - sum(3 * words[i] for i in full)
            shared = sum(w for i, w in enumerate(weight) if i not in full)
            want = [3 * words[i] if i in full else left * weight[i] / shared for i in range(len(words))]
            above = {i for i, target in enumerate(want) if target > 3 * words[i]}
            if not above:
                break
            full |= above
        sizes = spark.createDataFrame([(i, name, size) for i, (name, size) in enumerate(zip(names, words, strict=True))], "doc_id long, source string, size long")
        got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
        assert got == {name: pytest.approx(target) for name, target in zip(names, want, strict=True)}


def test_quotas_follow_the_highest_quotients(spark):
    targets = [613.0, 240.0, 240.0, 77.0, 0.0]
    frame = spark.createDataFrame([(f"s{i}", i, t) for i, t in enumerate(targets)], "source string, place long, target double")
    got = defaultdict(dict)
    for r in mixing.shard_quotas(frame, block_words=10, shards=4).collect():
        got[r["shard"]][r["place"]] = r["quota"]
    seats, upto = [0] * len(targets), {}
    for block in range(1, 118):
        best = max(range(len(targets)), key=lambda i: (targets[i] / (seats[i] + 0.5), -i))
        seats[best] += 1
        upto[block] = seats[:]
    for shard in range(1, 5):
        assert [sum(got[s][i] for s in range(1, shard + 1)) for i in range(len(targets))] == upto[shard * 117 // 4]


def test_fullest_mix_is_optimal():
    rng = random.Random(3)
    for _ in range(50):
        counts = {rng.randint(1, 40): rng.randint(1, 3) for _ in range(6)}
        room = rng.randint(5, 90)
        sums = {0}
        for length, count in counts.items():
            sums = {s + k * length for s in sums for k in range(count + 1)}
        mix = packing.fullest_mix(counts, room)
        assert all(copies <= counts[length] for length, copies in mix.items())
        assert sum(length * copies for length, copies in mix.items()) == max(s for s in sums if s <= room)


def test_packing_is_gapless_and_keeps_every_token(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4") for i, text, _ in ROWS}
    bins, total = defaultdict(list), defaultdict(int)
    for r in packing.pack(docs).collect():
        piece = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert len(piece) == r["length"] and zlib.crc32(piece.tobytes()) == r["ids_crc32"]
        assert r["piece"] == 0 or r["length"] == 1024
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
        total[r["doc_id"]] += r["length"]
    assert total == {i: len(x) for i, x in ids.items()}
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(bins) <= -(-sum(total.values()) // 1024) + 2


def test_packing_takes_very_long_runs_of_one_character(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 2_000_000, "x" * 2_000_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = {(r["doc_id"], r["start"]): (r["length"], r["ids_crc32"]) for r in packing.pack(docs).collect()}
    for i, text in enumerate(texts):
        ids, start = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"), 0
        while start < len(ids):
            length, checksum = pieces.pop((i, start))
            assert checksum == zlib.crc32(ids[start : start + length].tobytes())
            start += length
    assert not pieces


@pytest.mark.parametrize("weak_attempts", [0, 2])
def test_exact_copies_survive_identifier_clashes(docs, weak_attempts):
    def identify(chunk, attempt):
        return F.array(F.length(chunk) % 3) if attempt < weak_attempts else exact_copies.identifier(chunk, attempt)

    groups = defaultdict(list)
    for i, text, _ in ROWS:
        groups[text or ""].append(i)
    expected = {i: (max(group), len(group), i == max(group)) for group in groups.values() for i in group}
    found = exact_copies.find_copies(docs, identify).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == expected and len(found) == len(ROWS)


def test_chunks_join_to_the_text(docs):
    joined = F.array_join(exact_copies.chunks_of(F.col("text"), 20, 64), "")
    assert docs.where("text IS NOT NULL").where(joined != F.col("text")).isEmpty()


def slow_fingerprint(text: str) -> int:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies_match_all_pairs(docs):
    ids, prints = [i for i, *_ in ROWS], [slow_fingerprint(text) for _, text, _ in ROWS]
    label = {i: i for i in ids}
    for _ in ids:
        for i, a in zip(ids, prints, strict=True):
            label[i] = min(label[j] for j, b in zip(ids, prints, strict=True) if (a ^ b).bit_count() <= 4)
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in near_copies.find_near_copies(docs).collect()}
    assert got == {i: (p, label[i]) for i, p in zip(ids, prints, strict=True)}


def test_stages_tell_rows_with_shared_or_missing_ids_apart(spark):
    rng = random.Random(1)
    x, y, z, w, v = (prose(rng, 200) for _ in range(5))
    near = w + " end"
    rows = [(1, x, "a"), (1, y, "a"), (2, x, "a"), (None, z, "a"), (None, w, None), (7, z, "a"), (9, near, "a"), (5, v, "a"), (5, v, "a"), (6, None, "a"), (8, "", "a")]
    docs = documents(spark, rows)
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    expected = [(1, y), (2, x), (None, w), (7, z), (9, near), (5, v), (8, "")]
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted(expected, key=str)
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    prints = {text: slow_fingerprint(text) for text in (w, near)}
    linked = (prints[w] ^ prints[near]).bit_count() <= 4
    found = [(r["doc_id"], r["text"] or "") for r in kept.collect()]
    assert linked and sorted(found, key=str) == sorted([(1, x), (1, y), (7, z), (9, near), (5, v), (6, "")], key=str)


def test_every_close_pair_shares_a_mask():
    rng = random.Random(1)
    masks = near_copies.covering_masks(4)
    for _ in range(3000):
        change = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & change for mask in masks)


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    nobody = F.col("doc_id") < 0
    for result in (
        mixing.mix_sources(docs), packing.pack(docs), quality.score_quality(docs, labels, nobody), near_copies.find_near_copies(docs),
        exact_copies.find_copies(docs), toxicity.score_toxicity(docs, labels, nobody), personal_data.find_personal_data(docs),
        vector_search.nearest_vectors(vectors, F.col("vec_id") > 0), language_model.score_texts(docs, nobody),
    ):
        assert result.count() == 0
