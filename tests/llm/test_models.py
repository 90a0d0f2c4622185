"""Classifiers on held-out rows, extraction, personal data, vector search and the language model."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
from corpora import documents, odd_rows, prose
from pyspark.sql import functions as F

from triagebox.llm import language_model, page_text, personal_data, quality, toxicity, vector_search
from triagebox.llm.page_tree import PageTree


def labelled(spark, spoil):
    """Made-up documents, a quarter of them spoiled; odd ids are held out."""
    rng = random.Random(11)
    rows, labels = [], []
    for i in range(600):
        text, bad = prose(rng, rng.randint(30, 120)), i % 8 < 2
        rows.append((i, spoil(rng, text) if bad else text, "a"))
        labels.append((i, int(not bad), int(bad)))
    rows += [(1000, None, None), (1001, "", "a")]
    labels += [(1000, None, None), (5000, 1, 1)]
    return documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def accuracy(result, right) -> float:
    rows = [r for r in result.collect()]
    assert len(rows) == 602 and all(0 <= r["score"] <= 1 for r in rows)
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 1000]
    return sum(r["predicted"] == right(r["doc_id"]) for r in held) / len(held)


def test_quality_on_held_out_rows(spark):
    docs, labels = labelled(spark, lambda rng, text: text.upper().replace(" ", "$$ "))
    assert accuracy(quality.score_quality(docs, labels, F.col("doc_id") % 2 == 1), lambda i: int(i % 8 >= 2)) > 0.95


def test_toxicity_learns_unlisted_insults(spark):
    docs, labels = labelled(spark, lambda rng, text: text.replace(" ", " zorgling ", 3))  # an invented insult
    assert accuracy(toxicity.score_toxicity(docs, labels, F.col("doc_id") % 2 == 1), lambda i: int(i % 8 < 2)) > 0.95


def test_disguised_insults_count_at_any_length():
    disguised = lambda word: toxicity.tone(f"plain words around {word} here", {})[5]
    assert disguised("1d10t") == disguised("1" + "-" * 500 + "d10t") == 1 and disguised("tidiot") == 0


def test_toxic_rows_go_by_their_own_text(spark):
    docs, labels = labelled(spark, lambda rng, text: text.replace(" ", " zorgling ", 3))  # an invented insult
    clean, toxic = (docs.where(F.col("doc_id") == i).first()["text"] for i in (2, 0))
    extra = documents(spark, [(None, clean, "a"), (None, toxic, "a"), (2000, clean, "a"), (2000, toxic, None)])
    kept = toxicity.drop_toxic(docs.union(extra), labels)
    assert kept.columns == docs.columns
    assert [r["text"] for r in kept.where("doc_id = 2000 OR doc_id IS NULL").collect()] == [clean, clean]
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == docs.count()


def test_page_text_leaves_furniture_out(spark):
    body = "".join(f"<p>Paragraph {i} says\n something &amp; more, at some length, about its topic." for i in range(6))
    html = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a href=x>Home</a></li><li><a href=y>News</a></li></ul></nav>"
        f"<div class=ad>Buy now.</div><article><h1>A title</h1>{body}</article><section class=comments><h3>Comments</h3><div class=comment><p>I disagree.</p></div></section>"
        "<footer>&copy; us</footer></body></html>"
    )
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in page_text.extract_text(pages).collect()}
    expected = "\n\n".join(["A title", *(f"Paragraph {i} says something & more, at some length, about its topic." for i in range(6))])
    assert got == {1: (expected, len(expected)), 2: ("", 0), 3: ("", 0)}


def test_page_text_keeps_links_and_plain_text_of_the_article(spark):
    """Hand-written pages whose article holds linked items, a linked paragraph, a caption, code and text outside any paragraph."""
    long = [f"Paragraph {i} tells at some length, with commas, what the article is about." for i in range(5)]
    p = [f"<p>{text}</p>" for text in long]
    menu = "<nav><ul><li><a href=x>Home</a></li><li><a href=y>News</a></li><li><a href=z>Contact</a></li></ul></nav>"
    inner = {
        "item": ("<ul><li>First a plain item</li><li><a href=q>The report of last year</a></li><li>Then another plain item</li></ul>", ["First a plain item", "The report of last year", "Then another plain item"]),
        "paragraph": ("<p><a href=q>Read the whole report on the river here.</a></p>", ["Read the whole report on the river here."]),
        "plain": ("This sentence stands in the article itself, outside any paragraph.", ["This sentence stands in the article itself, outside any paragraph."]),
        "caption": ("<figure><img src=x><figcaption>The river in spring</figcaption></figure>", ["The river in spring"]),
        "code": ("<pre><code>print(river)</code></pre>", ["print(river)"]),
    }
    rows, expected = [], {}
    for name, (html, texts) in inner.items():
        for kind in ("<article>{}</article>", "<div class=content>{}</div>", "<main><div class='article-body'>{}</div></main>"):
            body = kind.format("<h1>A title</h1>" + "".join(p[:3]) + html + "".join(p[3:]))
            expected[len(rows)] = (name, kind, ["A title", *long[:3], *texts, *long[3:]])
            rows.append((len(rows), "u", f"<html><body>{menu}{body}<aside class=related><h3>More</h3><ul><li><a href=w>Other news</a></li></ul></aside><footer>&copy; us</footer></body></html>"))
    got = {r["page_id"]: r["text"].split("\n\n") for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {expected[i][:2]: got[i] for i in got} == {(name, kind): texts for name, kind, texts in expected.values()}


def test_open_markup_ends_as_in_browsers():
    page = PageTree("<div><p><b>one<br>two<p>three<ul><li>a<li>b</ul>four</div><textarea>no</textarea>")
    assert [text for text in page.text if text] == ["one two", "three", "a", "b", "four"]


def test_silent_element_left_open_ends_with_what_holds_it():
    for tag in "button select video audio object iframe noscript canvas svg".split():
        for holder in ("div", "nav", "span", "p"):
            page = PageTree(f"<article><{holder}><{tag}>no</{holder}><p>one</p><p>two</p></article>")
            assert [text for text in page.text if text] == ["one", "two"], (tag, holder)
    page = PageTree("<div>one <button><span>no</span><p>no<p>no</button>two<button>no<button>no</button> three</div><p><video src=x><p>four")
    assert [text for text in page.text if text] == ["one", "two three", "four"]


def test_formulas_belong_to_the_text():
    page = PageTree("<p>Let <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>no</annotation></semantics></math> hold.</p>")
    assert [text for text in page.text if text] == ["Let x=2 hold."]


def test_patterns_and_returning_numbers(spark):
    # Invented addresses and numbers.
    texts = [f"word {i} call +1 (988) 555-{1000 + i} or mail x{i}@mail.example.org from 10.0.0.{i} now 3.5 of 12" for i in range(60)]
    texts += ["first +1 (988) 555-2485, later 988-555-2485 again", "card 4111 1111 1111 1111 but not 4111 1111 1111 1112, 300.1.1.1 or a@b", None, ""]
    docs = documents(spark, [(i, text, "a") for i, text in enumerate(texts)])
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    assert [got[0][f"n_{kind}"] for kind in personal_data.KINDS] == [1, 1, 0, 1]
    assert got[60]["spans"] == "phone:6:23,phone:31:43" and got[60]["n_phone"] == 1
    assert got[61]["n_card"] == 1 and got[61]["n_ip"] == got[61]["n_email"] == 0 and got[61]["spans"].startswith("card:5:24")
    assert got[62]["spans"] == got[63]["spans"] == ""


def test_spans_of_the_patterns_match_a_plain_search(spark):
    """Random strings of invented addresses, numbers and their pieces."""
    def passes(kind: str, found: str) -> bool:
        digits = [int(c) for c in found if c.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rng = random.Random(3)
    pieces = ["4111 1111 1111 1111", "5500-0000-0000-0004", "10.0.0.7", "300.1.2.3", "a.b@c-d.org", "@", "+1 (988) 555-2485", "+", ".", "-", " ", "  ", "é", "\U0001f600", "word", "12", "7", "\n"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 14))) for _ in range(3000)]
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(documents(spark, [(i, text, "a") for i, text in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        spans = [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in patterns.items() for m in re.finditer(pattern, text) if passes(kind, m[0])]
        assert got[i]["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest(), text
        assert set(spans) <= set(got[i]["spans"].split(",")), text


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    values = rng.normal(size=(300, 12)).astype("float32")
    values[100:200] = values[100]  # equal vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (950, [1.0, None] + [0.0] * 10), (1000, [float("inf")] * 12)]
    got = {}
    for r in vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    whole = np.floor(values.astype(float) * 256).astype(int)
    assert sorted(got) == [0, 50, 100, 150, 200, 250]
    for query, found in got.items():
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        assert found == {n + 1: (i, scores[i]) for n, i in enumerate(best)}


def test_vector_search_stops_before_the_ends_of_its_lists(spark, monkeypatch):
    """Few vectors can still qualify when reading stops, and answers over several blocks are exact."""
    values = np.random.default_rng(5).normal(size=(900, 32)).astype("float32")
    whole = np.floor(values.astype(float) * 256).astype(int)
    open_, read = vector_search.may_qualify(whole[::50], whole, np.arange(0, 900, 50)[:, None] == np.arange(900), 5)
    assert read < 1 and open_.mean() <= vector_search.FEW
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 300)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(values)], "vec_id long, embedding array<float>, score string")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in vector_search.nearest_vectors(rows, F.col("vec_id") % 50 == 0).collect()}
    for query in range(0, 900, 50):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:5]
        assert [got[query, n + 1] for n in range(5)] == [(i, scores[i]) for i in best]


def test_language_model_counts_and_gain(spark):
    rows = odd_rows()
    texts = {i: [*(text or "").encode().lower().split(), b""] for i, text, _ in rows}
    counts = Counter(word for i, words in texts.items() if i % 5 for word in words)
    size, kinds = sum(counts.values()), len(counts)
    result = language_model.score_texts(documents(spark, rows), F.col("doc_id") % 5 == 0).collect()
    assert len(result) == len(rows)
    for r in result:
        words = texts[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), size)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (size + kinds + 1)) for w in words), rel_tol=1e-9)
        assert r["score"] < 0
    assert sum(r["score"] for r in result) > sum(r["base_score"] for r in result)


def test_language_model_tells_words_with_one_ending_apart(spark):
    # Made-up texts: "rain" and "train" end alike, but different words follow them.
    rows = [(i, ("rain falls", "train leaves")[i % 2], "a") for i in range(80)] + [(100, "rain falls", "a"), (101, "rain leaves", "a")]
    got = {r["doc_id"]: r["score"] for r in language_model.score_texts(documents(spark, rows), F.col("doc_id") >= 100).collect()}
    assert got[100] > got[101] + 0.5
