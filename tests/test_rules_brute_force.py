"""The column rules against plain-Python statements of the same rules, on many generated texts."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from couponlens.functions.rules import compact_date, decimal_number, discount_terms, merchant_int
from couponlens.operators.ranking import global_row_number

_ALPHABET = "0123456789" * 4 + " +-.:eE\tx,"


def _texts(n: int, seed: int, max_len: int = 12) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        k = rng.randint(0, max_len)
        out.append("".join(rng.choice(_ALPHABET) for _ in range(k)))
    return out


def _py_date(t: str):
    if not re.fullmatch(r"[0-9]{8}", t):
        return None
    try:
        return dt.date(int(t[:4]), int(t[4:6]), int(t[6:]))
    except ValueError:
        return None


def _py_merchant(t: str):
    s = t.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def _py_number(t: str):
    s = t.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    return float(s)


def _py_paid(t: str) -> float:
    if ":" in t:
        parts = t.split(":")
        thr, red = _py_number(parts[0]), _py_number(parts[1])
        if thr is not None and red is not None and thr > 0:
            return (thr - red) / thr
        return 1.0
    v = _py_number(t)
    return 1.0 if v is None else v


def test_date_rule_brute_force(spark):
    rng = random.Random(3)
    texts = [f"{rng.randint(1900, 2100):04d}{rng.randint(0, 13):02d}{rng.randint(0, 32):02d}" for _ in range(3000)]
    texts += [f"{rng.randint(0, 9999):04d}{rng.randint(0, 13):02d}{rng.randint(0, 32):02d}" for _ in range(1000)]
    texts += _texts(1000, 4, 10)
    got = dict(spark.createDataFrame([(t,) for t in texts], "t string").select("t", compact_date("t")).collect())
    for t in texts:
        assert got[t] == _py_date(t), t


def test_merchant_rule_brute_force(spark):
    texts = _texts(4000, 5) + [str(2**31 - 1), str(2**31), str(-(2**31)), "-" + str(2**31 + 1), "00000000000000000045045"]
    got = dict(spark.createDataFrame([(t,) for t in texts], "t string").select("t", merchant_int("t")).collect())
    for t in texts:
        assert got[t] == _py_merchant(t), repr(t)


def test_number_and_discount_brute_force(spark):
    texts = _texts(4000, 6, 9)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", decimal_number("t").alias("n"), discount_terms("t")["discount_rate_f"].alias("paid")).collect()
    for r in rows:
        want = _py_number(r["t"])
        assert (r["n"] is None and want is None) or r["n"] == pytest.approx(want), repr(r["t"])
        assert r["paid"] == pytest.approx(_py_paid(r["t"])), repr(r["t"])


def test_global_row_number_matches_sort(spark):
    rng = random.Random(8)
    rows = [(i, rng.randint(0, 50), rng.random()) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, a long, b double").repartition(9)
    ranked = global_row_number(df, [F.desc("a"), F.asc("b"), F.asc("id")], "rank")
    got = {r["id"]: r["rank"] for r in ranked.collect()}
    want = {row[0]: i + 1 for i, row in enumerate(sorted(rows, key=lambda r: (-r[1], r[2], r[0])))}
    assert got == want
