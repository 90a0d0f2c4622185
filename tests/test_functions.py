"""Column functions on small hand-made rows, including irregular ones."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from triagebox.functions import MISSING_TOKENS, normalize_text, null_if_missing, parse_number, priority_ordinal, text_length

PY_SPACES = [chr(c) for c in range(0x3001) if chr(c).isspace()]


def _texts(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [
        (r["t"], r["n"])
        for r in df.select(normalize_text(F.col("s")).alias("t")).select("t", text_length(F.col("t")).alias("n")).collect()
    ]


def test_whitespace_class_is_pythons(spark):
    assert len(PY_SPACES) == 29
    out = _texts(spark, ["x" + c + "y" for c in PY_SPACES] + ["x​y"])
    assert [t for t, _ in out[:-1]] == ["x y"] * 29
    assert out[-1] == ("x​y", 3)  # zero-width space is not white space


def test_normalize_examples(spark):
    out = _texts(spark, ["\ta \u001fb\n", None, "   ", "\U0001F600", "  two   words  "])
    assert out == [("a b", 3), ("nan", 3), ("", 0), ("\U0001F600", 1), ("two words", 9)]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(PY_SPACES + list("abé中")), max_size=12), min_size=1, max_size=8))
def test_normalize_is_idempotent_and_matches_python(spark, values):
    once = [t for t, _ in _texts(spark, values)]
    twice = [t for t, _ in _texts(spark, once)]
    assert once == twice
    assert once == [" ".join(v.split()) for v in values]


def test_missing_tokens(spark):
    df = spark.createDataFrame([(t,) for t in MISSING_TOKENS] + [(" NA",), ("na",), ("x",), (None,)], "s string")
    out = [r[0] for r in df.select(null_if_missing(F.col("s"))).collect()]
    assert out == [None] * 19 + [" NA", "na", "x", None]


def test_number_rule(spark):
    cases = {
        "1551234567890": 1551234567890.0,
        "1.551235e12": 1.551235e12,
        "1551234567890.0": 1551234567890.0,
        "+1": 1.0,
        "-2.5": -2.5,
        ".5": 0.5,
        "7.341e-01": 0.7341,
        "1E3": 1000.0,
        "inf": float("inf"),
        "-Infinity": float("-inf"),
        "1.": None,
        "NaN": None,
        "1d": None,
        "0x1p3": None,
        " 1": None,
        "1\n": None,
        "2019-03-04 10:22:01": None,
        "2019-03-04T10:22:01Z": None,
        "0.5.1": None,
        "-": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    out = dict(df.select("s", parse_number(F.col("s")).alias("v")).collect())
    assert out == cases


def test_priority_ordinals(spark):
    labels = ["Blocker", "Critical", "Major", "Minor", "Trivial", "major", " Major", "Major ", "P2", "High", None]
    df = spark.createDataFrame([(p,) for p in labels], "p string")
    out = [r[0] for r in df.select(priority_ordinal(F.col("p"))).collect()]
    assert out == [1, 2, 3, 4, 5, None, None, None, None, None, None]


def test_length_filter_decides_as_on_the_whole_text(spark):
    from triagebox.operators.text import long_enough, with_text

    words = ["a" * 29, "a" * 30, " " * 500 + "b" * 29, " " * 500 + "b" * 30, "c \u00a0" * 14 + " " * 300 + "d", "c  " * 15 + "d", "\U0001f600" * 30, "", None]
    rows = with_text(spark.createDataFrame([(w,) for w in words], "summary string"))
    found = [tuple(r) for r in rows.select(F.col("text_len") >= 30, long_enough(30)).collect()]
    assert all(whole == early for whole, early in found) and {early for _, early in found} == {True, False}
