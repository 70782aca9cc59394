"""Scalar vectors for the cleaning and cast expressions, including odd inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from peoplelake.functions import (
    date_text,
    decimal_measure,
    fill_category,
    float_key,
    int_key,
    int_measure,
    max_folded,
    person_name,
    strict_int,
)

NAMES = [
    ("Doe, Jane", "JANE DOE"),
    (" solo ", "SOLO"),
    ("Doe, Jane, Jr", "JANE, JR DOE"),
    ("Doe, Jane  ", "JANE   DOE"),
    ("Li, A      ", "A    LI"),
    ("Doe , Jane", "JANE DOE "),
    ("Doe,", " DOE"),
    (None, None),
]
CATEGORIES = [(" ", "UNKNOWN"), (" web", "WEB"), (None, "UNKNOWN"), ("unknown", "UNKNOWN")]
INT_KEYS = [(" 7 ", 7), ("1.0", None), ("3000000000", None), (" ", None), ("1e2", None), ("12a", None),
            ("007", 7), ("-3", -3), (None, None)]
FLOAT_KEYS = [("1.0", 1), ("-1.9", -1), ("16777217", 16777217), ("1d", None), ("NaN", None), ("inf", None),
              ("1e2", 100), ("none", None), ("1,000", None), (" 12.0 ", 12), ("1e12", None)]
DECIMALS = [("4.555", Decimal("4.56")), ("1,000", Decimal("0.00")), ("1e2", Decimal("0.00")),
            ("-10.50", Decimal("-10.50")), ("n/a", Decimal("0.00")), ("$52,310", Decimal("0.00")),
            (None, Decimal("0.00")), (" 7 ", Decimal("7.00"))]
INT_MEASURES = [("2.0", 0), ("-1", -1), (None, 0), (" 4 ", 4)]
DATES = [("7/5/2011", dt.date(2011, 7, 5)), ("07/10/83", dt.date(1983, 7, 10)), ("1/2/49", dt.date(2049, 1, 2)),
         ("1/2/50", dt.date(1950, 1, 2)), ("2/29/00", dt.date(2000, 2, 29)), ("2011-07-05", dt.date(2011, 7, 5)),
         ("20110705", dt.date(2011, 7, 5)), ("2/30/2011", None), (" ", None), ("pending", None),
         (" 12/31/1999 ", dt.date(1999, 12, 31)), ("13/1/2011", None), (None, None)]


def _apply(spark, expr, cases, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], f"i int, v {dtype}")
    got = {r["i"]: r["out"] for r in df.select("i", expr(F.col("v")).alias("out")).collect()}
    return [(cases[i][0], got[i], cases[i][1]) for i in range(len(cases))]


@pytest.mark.parametrize("expr,cases", [
    (person_name, NAMES), (fill_category, CATEGORIES), (int_key, INT_KEYS), (float_key, FLOAT_KEYS),
    (lambda c: decimal_measure(c, 18, 2), DECIMALS), (int_measure, INT_MEASURES), (date_text, DATES),
])
def test_scalar_vectors(spark, expr, cases):
    for raw, got, want in _apply(spark, expr, cases):
        assert got == want, (raw, got, want)


def test_decimal_that_does_not_fit_is_zero(spark):
    [(raw, got, want)] = _apply(spark, lambda c: decimal_measure(c, 5, 2), [("999.999", Decimal("0.00"))])
    assert got == want


def test_max_folded_ignores_case_and_trailing_spaces(spark):
    df = spark.createDataFrame([(1, "hours"), (1, "Hours "), (1, "Hours"), (1, "abc"), (2, None), (3, "b"),
                                (3, "B")], "k int, v string")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(max_folded("v").alias("m")).collect()}
    assert got == {1: "Hours", 2: None, 3: "B"}


def test_strict_int_fails_on_text(spark):
    df = spark.createDataFrame([("1",), ("x",)], "v string")
    with pytest.raises(Exception):
        df.select(strict_int("v", "Termd")).collect()
    ok = spark.createDataFrame([(" 1 ",), (None,)], "v string").select(strict_int("v", "Termd").alias("n"))
    assert sorted([r["n"] for r in ok.collect()], key=lambda x: (x is None, x)) == [1, None]
