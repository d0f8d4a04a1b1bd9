"""Scalar cases for the measure-cleaning expressions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from encore.functions import clean_number, strip_non_numeric, try_double

CLEAN_CASES = [
    ("85", 85.0), ("85%", 85.0), (" 72.5 ", 72.5), ("007", 7.0), ("1,234.5", 1234.5),
    ("3,5", 35.0), ("-5", 5.0), ("3:45", 345.0), ("2h 30m", 230.0), ("1e3", 13.0),
    ("45 min.", 45.0), ("approx. 5", 0.5), ("1.2.3", None), (".", None), ("", None),
    ("n/a", None), ("NaN", None), (None, None), ("١٢٣", None), ("9" * 400, None),
]

STRICT_CASES = [
    ("-5", -5.0), (" 72.5 ", 72.5), ("85", 85.0), ("1e3", 1000.0), ("+5", 5.0), (".5", 0.5),
    ("5.", 5.0), ("\t12\n", 12.0), ("85%", None), ("1,234", None), ("3:45", None), ("1.2.3", None),
    ("", None), ("1d", None), ("1f", None), ("0x10", None), ("n/a", None), (None, None),
]


def _values(spark, expr, cases):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, raw string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("raw"))).collect()]


def test_clean_number_cases(spark):
    got = _values(spark, clean_number, CLEAN_CASES)
    assert got == [c[1] for c in CLEAN_CASES]


def test_strip_non_numeric(spark):
    cases = [("2h 30m", "230"), ("-5", "5"), ("n/a", ""), ("1,234.5", "1234.5"), (None, None), ("٣4", "4")]
    assert _values(spark, strip_non_numeric, cases) == [c[1] for c in cases]


def test_try_double_cases(spark):
    got = _values(spark, try_double, STRICT_CASES)
    assert got == [c[1] for c in STRICT_CASES]


@pytest.mark.parametrize("text,check", [
    ("NaN", math.isnan), ("-nan", math.isnan), ("Infinity", lambda v: v == math.inf),
    ("-INF", lambda v: v == -math.inf), (" +inf ", lambda v: v == math.inf),
])
def test_try_double_special_values(spark, text, check):
    (value,) = _values(spark, try_double, [(text, None)])
    assert value is not None and check(value)


def test_clean_number_never_negative(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=30, deadline=None)
    @given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
    def check(texts):
        df = spark.createDataFrame([(t,) for t in texts], "raw string")
        for (v,) in df.select(clean_number("raw")).collect():
            assert v is None or (v >= 0 and math.isfinite(v))

    check()
