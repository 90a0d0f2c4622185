"""Host-level quality rules, source divergence and ranked search against brute-force versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpora import documents, odd_rows, prose
from pyspark.sql import functions as F

from triagebox.llm import lexical_search, quality_rules, source_divergence

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def texts_with_repeats() -> list[tuple]:
    rng = random.Random(9)
    rows = odd_rows()
    for i in range(300, 340):
        passage = prose(rng, rng.randint(6, 12))
        lines = [passage if rng.random() < 0.3 else prose(rng, rng.randint(1, 9)) for _ in range(rng.randint(1, 12))]
        rows.append((i, rng.choice(("\n", " ", "\n \t\n", "#\n|")).join(lines), rng.choice("ab")))
    rows += [(340, "ba " * 400, "a"), (341, "# $ % & * | < >\x1f\xa0", "a"), (None, rows[-1][1], "b"), (342, "Ba\r\nBa\r\nba", None)]
    return rows + rows[-3:]


def slow_measures(text: str | None) -> tuple:
    text = text or ""
    words, places = WORD.findall(text), defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    covered = {i + k for starts in places.values() if len(starts) > 1 for i in starts for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_rules_measure_whole_texts(spark):
    rows = texts_with_repeats()
    found = quality_rules.judge(documents(spark, rows)).collect()
    expected = sorted((str(i), *slow_measures(text)) for i, text, _ in rows)
    assert sorted((str(r["doc_id"]), *r[1:6]) for r in found) == expected
    assert any(line[5] for line in expected) and any(line[4] for line in expected)
    for r in found:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def judged_hosts(spark, shares: dict[str, tuple[int, int]]) -> dict[str, list]:
    """Verdicts of hosts given as (documents, too short ones among them)."""
    rng, rows = random.Random(2), []
    for host, (count, short) in shares.items():
        rows += [(len(rows) + i, prose(rng, 5 if i < short else 60), host) for i in range(count)]
    hosts, found = {i: host for i, _, host in rows}, defaultdict(list)
    for r in quality_rules.judge(documents(spark, rows)).collect():
        found[hosts[r["doc_id"]]].append(r)
    return found


def test_bad_hosts_take_their_good_pages_with_them(spark):
    found = judged_hosts(spark, {"good": (200, 4), "mixed": (200, 40), "bad": (200, 180), "other": (100, 10)})
    assert 0.02 < found["good"][0]["host_rate"] < 0.03 and 0.85 < found["bad"][0]["host_rate"] < 0.9  # drawn to the middle
    for host, rows in found.items():
        assert all(r["kept"] == (not r["base_failed"] and host != "bad") for r in rows)


def test_few_bad_pages_do_not_condemn_a_small_host(spark):
    found = judged_hosts(spark, {"small": (3, 2)} | {f"h{i}": (100, 5 + 3 * i) for i in range(6)})
    assert found["small"][0]["host_rate"] < 0.4 and sum(r["kept"] for r in found["small"]) == 1


def slow_divergence(rows: list[tuple], least: int, top: int) -> set[tuple]:
    holding, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = LETTERS.findall((text or "").translate(LOWER))
        holding[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    result = set()
    for lang, documents_with in holding.items():
        kept = [t for t, n in documents_with.items() if n >= least]

        def shares(found):
            total = sum(found[t] for t in kept)
            return {t: 1 + 10**9 * (found[t] + 5) // (total + 5 * len(kept)) for t in kept}

        of = {source: shares(found) for (group, source), found in counts.items() if group == lang}
        usual = shares(sum((counts[lang, source] for source in of), Counter()))
        for source, own in of.items():
            pairs = sorted((-sum(abs(own[t] - other[t]) for t in kept), name.encode()) for name, other in of.items() if name != source)
            terms = sorted((usual[t] - own[t], t.encode()) for t in kept if counts[lang, source][t] and own[t] > usual[t])[:top]
            for part, ranked in (("pair", pairs), ("term", terms)):
                result |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return result


@pytest.mark.parametrize("postings", [40, 600_000])
def test_divergence_is_exact_for_any_block_size(spark, monkeypatch, postings):
    monkeypatch.setattr(source_divergence, "PAGE_TERMS", 7)
    monkeypatch.setattr(source_divergence, "MATRIX_CELLS", 20)
    rng = random.Random(4)
    rows = [(rng.choice(("en", "fr", "é", None)), source, text) for _, text, source in texts_with_repeats()]
    rows += [("xx", "alone", "few words"), ("xx", None, None), ("en", "silent", "12 34"), ("en", "É\xa0", "Été ÉTÉ\x85été")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(3).withColumns({n: F.lit("x") for n in ("place", "shard", "value")})
    found = source_divergence.audit_sources(docs, least=3, top_terms=5, postings=postings).collect()
    assert {tuple(r) for r in found} == slow_divergence(rows, 3, 5) and len(found) == len(set(found))


def slow_search(rows: list[tuple], items: list[tuple], best: int) -> set[tuple]:
    docs = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text, _ in rows]
    docs = [(i, terms) for i, terms in docs if terms]
    length, holding = sum(terms.total() for _, terms in docs), Counter(t for _, terms in docs for t in terms)
    result = set()
    for item, text in items:
        asked, scores = Counter(TERM.findall((text or "").translate(LOWER))), []
        for i, terms in docs:
            m = 25 + 75 * terms.total() * len(docs) // length
            weight = {t: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holding[t] + 1))) for t in asked}
            score = sum(n * weight[t] * (10**9 * terms[t] // (1000 * terms[t] + 8 * m)) for t, n in asked.items() if t in terms)
            if score > 0:
                scores.append((-score, i is None, i))
        result |= {(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:best], 1)}
    return result


@pytest.mark.parametrize("block_chars", [200, 16_000_000])
def test_search_finds_the_best_documents(spark, monkeypatch, block_chars):
    monkeypatch.setattr(lexical_search, "BUCKET_ROWS", 16)
    rows = [row for row in texts_with_repeats() if row[0] is not None]
    rows.append((None, rows[3][1], "a"))
    items = [(k, rows[k][1][5:300]) for k in (0, 3, 8, 60)] + [(90, None), (91, ""), (92, "unheard of"), (93, "ba BA Ba ce"), (93, "ba BA Ba ce")]
    asked = spark.createDataFrame(items, "item_id int, text string").withColumn("score", F.lit("x"))
    found = [tuple(r) for r in lexical_search.search_documents(documents(spark, rows), asked, 7, block_chars).collect()]
    assert set(found) == slow_search(rows, items, 7) and len(found) == len(set(found))


def test_short_vectors_are_never_read():
    """Once ten documents answer a question well, buckets of short vectors are passed over."""
    roots, asked = np.ones(3), lexical_search.question([0, 1], [1, 1, 1])
    search = lexical_search.Search([asked], 10)
    for size in (1000, 900, 10, 5):
        impacts = [np.array([size, size])] * 20
        search.read(lexical_search.Bucket(np.arange(20) + size, np.full(20, size * 2**0.5), [np.array([0, 1])] * 20, impacts, roots))
    assert search.buckets_read == 1 and search.least[0] == 2000


def test_audits_of_empty_tables_are_empty(spark):
    docs = documents(spark, []).withColumn("lang", F.lit("en"))
    items = spark.createDataFrame([(1, "ba")], "item_id int, text string")
    some = documents(spark, [(1, "ba ce", "a")])
    for result in (
        quality_rules.judge(docs), source_divergence.audit_sources(docs),
        lexical_search.search_documents(docs, items), lexical_search.search_documents(some, items.limit(0)),
    ):
        assert result.count() == 0
