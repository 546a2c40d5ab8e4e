"""Edge cases of the shared parsing rules, checked on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from couponlens.functions.rules import (
    compact_date,
    discount_terms,
    distance_value,
    merchant_int,
    missing_to_null,
    null_token,
)
from couponlens.functions.text import python_float_text, six_decimals


def _one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_compact_date_rule(spark):
    texts = ["20160101", "20160229", "20160230", "2016011", "2016-03-01", "20161301", "0", " 20160302", "junk", None, "201601011", "00000101"]
    got = dict(_one_column(spark, texts).select("v", compact_date("v").alias("d")).collect())
    assert str(got["20160101"]) == "2016-01-01"
    assert str(got["20160229"]) == "2016-02-29"
    for bad in ["20160230", "2016011", "2016-03-01", "20161301", "0", " 20160302", "junk", "201601011", "00000101"]:
        assert got[bad] is None, bad
    assert got[None] is None


def test_merchant_rule(spark):
    texts = ["45045", " 45045 ", "0045045", "+7", "-3", "n/a", "", "2147483647", "2147483648", "1_000", "12.0", "\t9\t", None]
    got = dict(_one_column(spark, texts).select("v", merchant_int("v").alias("m")).collect())
    assert got["45045"] == got[" 45045 "] == got["0045045"] == 45045
    assert got["+7"] == 7 and got["-3"] == -3
    assert got["2147483647"] == 2147483647 and got["\t9\t"] == 9
    for bad in ["n/a", "", "2147483648", "1_000", "12.0", None]:
        assert got[bad] is None, bad


# Discount texts with their decoded terms: is_manjian, threshold, reduction, fraction paid.
DISCOUNT_CASES = {
    "0.9": (0.0, 0.0, 0.0, 0.9),
    "200:20": (1.0, 200.0, 20.0, 0.9),
    "fixed": (0.0, 0.0, 0.0, 1.0),
    "0:5": (1.0, 0.0, 5.0, 1.0),
    "20:30": (1.0, 20.0, 30.0, -0.5),
    "30:5:1": (1.0, 30.0, 5.0, 25.0 / 30.0),
    "20:": (1.0, 20.0, None, 1.0),
    ":5": (1.0, None, 5.0, 1.0),
    "0.9 ": (0.0, 0.0, 0.0, 0.9),
    "150：20": (0.0, 0.0, 0.0, 1.0),
    "1.0": (0.0, 0.0, 0.0, 1.0),
    None: (0.0, 0.0, 0.0, 1.0),
}


def test_discount_decoding(spark):
    terms = discount_terms("v")
    df = _one_column(spark, list(DISCOUNT_CASES)).select("v", *[c.alias(k) for k, c in terms.items()])
    for row in df.collect():
        want = DISCOUNT_CASES[row["v"]]
        got = (row["is_manjian"], row["manjian_threshold"], row["manjian_reduction"], row["discount_rate_f"])
        for g, w in zip(got, want):
            assert (g is None and w is None) or g == pytest.approx(w), (row["v"], got, want)


def test_distance_rule(spark):
    cases = {"3": 3.0, " 3": 3.0, "12.5": 12.5, "-1": -1.0, "n/a": -1.0, "10+": -1.0, "": -1.0, None: -1.0, "null": -1.0}
    got = dict(_one_column(spark, list(cases)).select("v", distance_value("v").alias("d")).collect())
    assert got == cases


def test_missing_rules(spark):
    df = _one_column(spark, ["null", "", None, "NULL", " null", "x"])
    off = dict(df.select("v", missing_to_null("v").alias("m")).collect())
    assert off["null"] is None and off[""] is None and off[None] is None
    assert off["NULL"] == "NULL" and off[" null"] == " null" and off["x"] == "x"
    on = dict(df.select("v", null_token("v").alias("m")).collect())
    assert on["null"] is None and on[""] == "" and on["NULL"] == "NULL"


def test_six_decimals_matches_correct_rounding(spark):
    pairs = [(a, b) for b in range(1, 300) for a in range(b + 1)]
    df = spark.createDataFrame(pairs, "a long, b long").select((F.col("a") / F.col("b")).alias("x"))
    for x, text in df.select("x", six_decimals("x")).collect():
        assert text == "%.6f" % x
    assert spark.range(1).select(six_decimals(F.lit(1 / 128))).first()[0] == "0.007812"


def test_python_float_text_matches_repr(spark):
    values = [0.0, 1.0, 0.5, 1 / 3, 5e-06, 1.5e-05, 0.0001, 0.0005, 0.000123, 0.001, 12345678.9, 1e16, -0.25]
    values += [k / 1e6 for k in range(0, 1_000_001, 997)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for x, text in df.select("x", python_float_text("x")).collect():
        assert text == repr(x)


def test_white_space_around_numbers_needs_no_pattern_replacement(spark):
    got = _one_column(spark, [" \t\n\x0b\f\r7\r\f\x0b\n\t ", " 7", "7 7"]).select(merchant_int("v").alias("m"))
    assert [r["m"] for r in got.collect()] == [7, None, None]
    assert "regexp_replace" not in got._jdf.queryExecution().optimizedPlan().toString()
