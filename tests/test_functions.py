"""Column expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import re
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.defaults import MISSING_TOKENS
from starmart.functions import (
    clean_text, coerce_int, date_key, hired_flag, normalize_country, parse_iso_date,
    parse_number, rate_pct, strip, title_case, yoe_band_bins, yoe_band_case,
)


def _eval(spark, values, expr_fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def py_title(s: str) -> str:
    """Capitalise each maximal run of letters, lower-case the rest of the run."""
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[:1].upper() + m.group(0)[1:].lower(), s)


def test_strip_removes_unicode_edge_space(spark):
    vals = [" a ", "\ta\t", " Ana ", " x y　", "\x1cz\x1f", "", None, "  "]
    assert _eval(spark, vals, strip) == [None if v is None else v.strip() for v in vals]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab \t  é.-'")), max_size=8),
                min_size=1, max_size=15))
def test_strip_matches_python(spark, values):
    assert _eval(spark, values, strip) == [v.strip() for v in values]


def test_missing_tokens_become_nan(spark):
    vals = [*MISSING_TOKENS, "", "  ", None, " NA ", "na", "Ana"]
    expected = ["nan"] * (len(MISSING_TOKENS) + 4) + ["na", "Ana"]
    assert _eval(spark, vals, clean_text) == expected


@pytest.mark.parametrize("raw, std", [
    ("USA", "United States"), (" us ", "United States"), ("U.S.A.", "United States"),
    ("United States of America", "United States"), ("EE.UU.", "United States"),
    ("united states", "United States"), ("UK", "United Kingdom"), ("u.k.", "United Kingdom"),
    ("Brasil", "Brazil"), ("BRAZIL", "Brazil"), ("guinea-bissau", "Guinea-Bissau"),
    ("cote d'ivoire", "Cote D'Ivoire"), ("u.s.", "U.S."), ("méxico", "México"), ("NA", "Nan"),
    (None, "Nan"), ("cocos (keeling) islands", "Cocos (Keeling) Islands"), ("\tEcuador ", "Ecuador"),
])
def test_normalize_country(spark, raw, std):
    assert _eval(spark, [raw], normalize_country) == [std]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aBcé-' .xYZ1")), max_size=10),
                min_size=1, max_size=15))
def test_title_case_matches_letter_runs(spark, values):
    assert _eval(spark, values, title_case) == [py_title(v) for v in values]


def py_number(s):
    if s is None:
        return None
    t = s.strip()
    if t == "" or t in MISSING_TOKENS:
        return None
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", t):
        return None
    return float(t)


def test_parse_number(spark):
    vals = ["7", " 7.0 ", "6.5", "10", "11", "-1", ".5", "1e1", "NaN", "abc", "7,5", "inf", "7d",
            "", None, " 9 ", "+3", "2.", "n/a"]
    assert _eval(spark, vals, parse_number) == [py_number(v) for v in vals]


def test_coerce_yoe_truncates_toward_zero(spark):
    vals = ["2.9", "-1.5", "-1", "unknown", None, " 3 ", "9 years", "ten", "1e3", "9999999",
            "99999999999", "NaN", "", "0.99"]
    expected = [2, -1, -1, 0, 0, 3, 0, 0, 1000, 9999999, 0, 0, 0, 0]
    assert _eval(spark, vals, coerce_int) == expected


def test_parse_iso_date(spark):
    vals = ["2021-02-28", "2021-02-30", "31/12/2020", "2020-02-29", "2019-01-19 20:35:06",
            "2019-01-19T23:59:59", " 2020-03-31 ", "2020-3-31", "n/a", None, "", "20200101",
            "2020-13-01", "2020-01-01 junk"]
    expected = [dt.date(2021, 2, 28), None, None, dt.date(2020, 2, 29), dt.date(2019, 1, 19),
                dt.date(2019, 1, 19), dt.date(2020, 3, 31), None, None, None, None, None, None, None]
    assert _eval(spark, vals, parse_iso_date) == expected


def test_date_key(spark):
    out = _eval(spark, [dt.date(2020, 2, 29), None], date_key, "v date")
    assert out == [20200229, None]


def test_hired_flag_threshold_and_nulls(spark):
    df = spark.createDataFrame([(7.0, 7.0), (6.5, 10.0), (None, 9.0), (10.0, 7.0), (7.0, None)],
                               "a double, b double")
    got = [r[0] for r in df.select(hired_flag("a", "b")).collect()]
    assert got == [1, 0, 0, 1, 0]


def test_yoe_bandings_disagree_outside_range(spark):
    vals = [-2, -1, 0, 2, 3, 5, 6, 10, 11, 1_000_000, 1_000_001]
    bins = _eval(spark, vals, yoe_band_bins, "v int")
    case = _eval(spark, vals, yoe_band_case, "v int")
    assert bins == [None, None, "0-2", "0-2", "3-5", "3-5", "6-10", "6-10", "11+", "11+", None]
    assert case == ["0-2", "0-2", "0-2", "0-2", "3-5", "3-5", "6-10", "6-10", "11+", "11+", "11+"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5000), st.integers(1, 5000)), min_size=1, max_size=30))
def test_rate_pct_is_exact_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "h long, n long")
    got = [r[0] for r in df.select(rate_pct("h", "n")).collect()]
    for (h, n), g in zip(pairs, got):
        hundredths = math.floor(Fraction(10000 * h, n) + Fraction(1, 2))
        assert g == hundredths / 100
