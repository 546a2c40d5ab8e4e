"""Recommendations, coupon budgets and customer scores on small made-up records, and held-out purchases."""

from __future__ import annotations

import datetime as dt
import random

from couponlens.operators import customers, receipts, store_coupons
from couponlens.plans.inputs import offline
from couponlens.sources.tables import OFFLINE_COLUMNS
from tests.conftest import rows_match

SCHEMA = ", ".join(f"{c} string" for c in OFFLINE_COLUMNS)
BOUGHT = "User_id string, Merchant_id int, day date, with_coupon boolean"


class KnownTastes:
    """Stands in for a fitted model: whole-number scores with many ties, listed in no useful order among ties."""

    def __init__(self, spark, scores: dict[tuple[int, int], int]):
        self.scores, self.asked = scores, []
        self.itemFactors = spark.createDataFrame([(s,) for s in sorted({s for _, s in scores})], "id int")

    def recommendForUserSubset(self, waiting, length):
        self.asked.append(length)
        rows = []
        for (customer,) in waiting.collect():
            listed = [(s, float(v)) for (c, s), v in self.scores.items() if c == customer]
            listed.sort(key=lambda x: (-x[1], -x[0]))
            rows.append((customer, listed[:length]))
        return waiting.sparkSession.createDataFrame(
            rows, "customer int, recommendations array<struct<Merchant_id: int, rating: float>>"
        )


def test_coupon_budget_counts_every_use_and_receipt(spark):
    past = [
        ("1", "7", "c", "20:5", "1", "20160501", "20160502"),
        ("1", " 07", "c", "20:5", "1", None, "20160502"),
        ("1", "7", "c", "0.9", "1", "20160501", "20160503"),
        ("1", "7", None, "20:5", "1", None, "20160502"),  # no coupon
        ("1", "7", "c", "20:5", "1", "20160501", "20160231"),  # no such day
        ("2", "x", "c", "20:", "1", "20160501", "20160502"),
        ("2", None, "c", "30:2", "1", "20160501", "20160502"),
    ]
    expected = [("7", 5.0, 0.5), ("7", 0.0, 0.25), ("8", 10.0, 0.125), ("y", 1.0, 1.0)]
    got = store_coupons.coupon_budget(
        spark.createDataFrame(past, SCHEMA),
        spark.createDataFrame(expected, "Merchant_id string, manjian_reduction double, Probability double"),
    )
    want = [(7, 3, 10.0, 2, 0.75, 2.5), (8, 0, 0.0, 1, 0.125, 1.25), (None, 2, 2.0, 1, 1.0, 1.0)]
    rows_match([tuple(r) for r in got.collect()], want)


def test_customers_with_equal_values_get_equal_scores(spark):
    # Made up: four customers bought on one day, one later and more often.
    rows = [(u, "x", None, None, None, None, "20160501") for u in "abcd"]
    rows += [("e", None, c, None, None, None, day) for c, day in [("c", "20160502"), (None, "20160502"), (None, "20160503")]]
    got = {r[0]: tuple(r)[2:] for r in customers.customer_segments(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {**{u: (1, 0, 1, 1) for u in "abcd"}, "e": (2, 1, 5, 5)}
