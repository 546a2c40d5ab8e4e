"""Small hand-built logs with known answers, including odd rows, checked row by row and in order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from couponlens.functions.text import six_decimals
from couponlens.operators import consumption, features, online_quality, receipts, timing, usage
from couponlens.sources.offline import offline_scan, scoring_scan
from couponlens.sources.online import positional_scan, with_merchant_id

# A made-up online file: a junk date, an unclassified row, a bad merchant, a long row, a short row,
# a repeated header and an empty date.
ONLINE_HEADER = "c0,Merchant_id,c2,Coupon_id,c4,c5,Date"
ONLINE_FILE = [
    ONLINE_HEADER,
    "u,10001,x,A,x,x,20160105",
    "u,10001,x,A,x,x,null",
    "u,10001,x,null,x,x,20160106",
    "u,9,x,fixed,x,x,20160107",
    "u,9,x,fixed,x,x,junk",
    "u,10002,x,null,x,x,null",
    "u,n/a,x,fixed,x,x,20160108",
    "u,10001,x,B,x,x,20160109,extra",
    "u,10001,x,A",
    ONLINE_HEADER,
    "u,10003,x,B,x,x,",
]

# A made-up offline log: lags of 0, 15, 16 and -1 days, use days 10, 11, 20, 21 and 31, both sides
# of the cutoff, a purchase without coupon and an impossible date.
OFFLINE_ROWS = [
    ("1", "1", "10", "200:20", "0", "20160110", "20160110"),
    ("2", "1", "10", "200:20", "null", "20160105", "20160120"),
    ("3", "1", "10", "200:20", "3", "20160105", "20160121"),
    ("4", "2", "9", "0.9", "10", "20160112", "20160111"),
    ("5", "2", "9", "0.9", "1", "20160630", "null"),
    ("6", "2", "9", "0.9", "1", "20160701", "20160731"),
    ("7", "3", "null", "null", "2", "null", "20160301"),
    ("8", "3", "fixed", "fixed", "null", "20160229", "20160230"),
]
OFFLINE_SCHEMA = "User_id string, Merchant_id string, Coupon_id string, Discount_rate string, Distance string, Date_received string, Date string"


@pytest.fixture(scope="module")
def online(spark):
    rows = [("f1.csv", i + 1, line, dt.datetime(2016, 1, 20)) for i, line in enumerate(ONLINE_FILE)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string, file_time timestamp")
    return lines, positional_scan(lines, header=ONLINE_HEADER)


@pytest.fixture(scope="module")
def offline(spark):
    return offline_scan(spark.createDataFrame(OFFLINE_ROWS, OFFLINE_SCHEMA))


def test_coupon_usage_in_order(online):
    _, scanned = online
    got = [tuple(r) for r in usage.coupon_usage_counts(scanned).collect()]
    assert got == [("fixed", 3), ("B", 2), ("A", 1)]


def test_merchant_consumption_in_order(online):
    _, scanned = online
    got = [tuple(r) for r in consumption.merchant_consumption(with_merchant_id(scanned)).collect()]
    assert got == [(9, 0, 0, 2), (10001, 1, 1, 2), (10002, 0, 0, 0), (10003, 0, 0, 1)]


def test_positive_ratio_top_and_report(online):
    _, scanned = online
    table = consumption.merchant_consumption(with_merchant_id(scanned))
    top = consumption.positive_ratio_top(table, 10)
    lines = [
        r[0]
        for r in top.select(
            F.concat_ws(" ", F.col("Merchant_id").cast("string"), six_decimals("pos_ratio"),
                        F.col("pos_cnt").cast("string"), F.col("total_cnt").cast("string"))
        ).collect()
    ]
    assert lines == ["9 1.000000 2 2", "10003 1.000000 1 1", "10001 0.500000 2 4"]
    ranked = consumption.positive_ratio_ranking(table).orderBy("rank").select("Merchant_id", "rank").collect()
    assert [tuple(r) for r in ranked] == [(9, 1), (10003, 2), (10001, 3)]


def test_scan_rejects_and_classes(online):
    lines, scanned = online
    rejects = dict(tuple(r) for r in online_quality.scan_rejects(lines, header=ONLINE_HEADER).collect())
    assert rejects == {"header": 2, "short": 1, "bad_merchant": 1}
    classes = dict(
        (r["line_no"], r["class"]) for r in consumption.consumption_classes(scanned).collect()
    )
    assert classes[2] == "positive" and classes[3] == "negative" and classes[4] == "normal"
    assert classes[7] == "none" and classes[12] == "positive"
    invalid = [tuple(r) for r in online_quality.invalid_merchant_values(scanned).collect()]
    assert invalid == [("n/a", 1)]


def test_time_distribution_in_order(offline):
    got = [tuple(r) for r in timing.time_distribution(offline).collect()]
    assert got == [("10", 0.333333, 0.333333, 0.333333), ("9", 0.0, 0.5, 0.5)]


def test_training_samples(offline):
    samples = features.training_samples(offline).orderBy("User_id").collect()
    assert [r["User_id"] for r in samples] == ["1", "2", "3", "4", "5", "8"]
    assert [r["label"] for r in samples] == [1.0, 1.0, 0.0, 0.0, 0.0, 0.0]
    assert [r["recv_day"] for r in samples] == [10.0, 5.0, 5.0, 12.0, 30.0, 29.0]
    assert [r["recv_dow"] for r in samples] == [1.0, 3.0, 3.0, 3.0, 5.0, 2.0]
    assert samples[1]["distance_f"] == -1.0 and samples[0]["discount_rate_f"] == pytest.approx(0.9)


def test_labels_and_outcomes(offline):
    labels = {(r["Date_received"], r["Date"]): (r["lag_days"], r["label"], r["rows"])
              for r in receipts.redemption_labels(offline).collect()}
    assert labels[("20160110", "20160110")] == (0, 1.0, 1)
    assert labels[("20160105", "20160121")] == (16, 0.0, 1)
    assert labels[("20160112", "20160111")] == (-1, 0.0, 1)
    assert labels[("20160229", "20160230")] == (None, 0.0, 1)
    outcomes = {r["month"]: tuple(r)[1:] for r in receipts.monthly_receipt_outcomes(receipts.receipts(offline)).collect()}
    # 2016-01: lag 0 and 15 used, 16 later, -1 other.
    assert outcomes["2016-01"] == (4, 2, 1, 0, 1)
    assert outcomes["2016-02"] == (1, 0, 0, 0, 1)
    assert outcomes["2016-06"] == (1, 0, 0, 1, 0)
    assert outcomes["2016-07"] == (1, 0, 1, 0, 0)


def test_scoring_features_fill_dates(spark):
    rows = [("1", "1", "5", "0.9", "2", "20160701"), ("1", "1", "5", "0.9", "2", "2016071"), ("1", "1", "null", "0.9", "2", "20160701")]
    scored = features.scoring_features(
        scoring_scan(spark.createDataFrame(rows, OFFLINE_SCHEMA.rsplit(",", 1)[0]))
    ).collect()
    assert len(scored) == 2
    assert {(r["recv_day"], r["recv_dow"]) for r in scored} == {(1.0, 6.0), (0.0, 0.0)}
