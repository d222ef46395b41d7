"""Text conversions follow Python's float() and int() as the consumer uses them."""

from __future__ import annotations

import math

import pytest

from tradeloom.functions.columns import float_from_text, long_from_text

SAMPLES = [
    "1.5", " 1.5 ", "1_000.25", "1__0", "_1", "1_", "nan", "NaN", "-nan", "inf", "-Infinity", "+inf",
    "infinity", "1e5", "1E-3", ".5", "5.", "+1.5", "-0", "1.5d", "1.5f", "0x10", "abc", "", " ", "1 2",
    "12", "007", "-12", "1.9", "9223372036854775807", "9223372036854775808", "\t42\n", "1,5", "١٢",
]


def python_float(text):
    try:
        return float(text)
    except (ValueError, OverflowError):
        return None


def python_long(text):
    if not text.isascii():
        return None
    try:
        n = int(text)
    except ValueError:
        return None
    return n if -(2 ** 63) <= n < 2 ** 63 else None


@pytest.fixture(scope="module")
def converted(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "s string")
    rows = df.select("s", float_from_text("s").alias("f"), long_from_text("s").alias("n")).collect()
    return {r.s: (r.f, r.n) for r in rows}


@pytest.mark.parametrize("text", SAMPLES)
def test_float_text(converted, text):
    expected = python_float(text) if text.isascii() else None
    got = converted[text][0]
    if expected is None:
        assert got is None
    elif math.isnan(expected):
        assert got is not None and math.isnan(got)
    else:
        assert got == expected


@pytest.mark.parametrize("text", SAMPLES)
def test_integer_text(converted, text):
    assert converted[text][1] == python_long(text)
