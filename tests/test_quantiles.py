"""Exact quantiles: both methods agree with a direct computation of the stated formula."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import triagebox.operators.quantiles as quantiles


def _direct(values, p):
    xs = sorted(v for v in values if v is not None)
    if not xs:
        return None
    h = (len(xs) - 1) * p
    lo, hi = math.floor(h), math.ceil(h)
    return xs[lo] if lo == hi else xs[lo] + (h - lo) * (xs[hi] - xs[lo])


LEVELS = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]


@pytest.mark.parametrize("limit", [quantiles.HISTOGRAM_LIMIT, 1])
@settings(max_examples=15, deadline=None)
@given(values=st.lists(st.one_of(st.none(), st.sampled_from([0.05, 0.1, 0.1, 0.3, 0.5, 0.9, 1.7]), st.floats(0, 1)), max_size=25))
def test_both_methods_match_formula(spark, limit, values):
    saved = quantiles.HISTOGRAM_LIMIT
    quantiles.HISTOGRAM_LIMIT = limit  # 1 forces narrowing
    try:
        df = spark.createDataFrame([(v,) for v in values], "S double")
        got = quantiles.exact_quantiles(df, "S", LEVELS)
    finally:
        quantiles.HISTOGRAM_LIMIT = saved
    for p in LEVELS:
        expected = _direct(values, p)
        assert got[p] == expected or (expected is not None and abs(got[p] - expected) <= 1e-12)


@pytest.mark.parametrize("accuracy", [8, 100])
def test_narrowing_takes_several_rounds_past_hot_and_infinite_values(spark, monkeypatch, accuracy):
    monkeypatch.setattr(quantiles, "HISTOGRAM_LIMIT", 1)
    monkeypatch.setattr(quantiles, "ACCURACY", accuracy)
    values = [0.5] * 700 + [float(i * i % 1009) for i in range(1200)] + [1e300, float("inf"), float("-inf"), -7.25]
    levels = [0.0, 0.001, 0.2, 0.35, 0.5, 0.77, 0.999, 1.0]
    got = quantiles.exact_quantiles(spark.createDataFrame([(v,) for v in values], "S double"), "S", levels)
    assert got == {p: pytest.approx(_direct(values, p), rel=1e-12) for p in levels}


def test_levels_outside_range_are_refused(spark):
    with pytest.raises(ValueError):
        quantiles.exact_quantiles(spark.createDataFrame([(1.0,)], "S double"), "S", [1.5])
