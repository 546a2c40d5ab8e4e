"""Counts as of a day, drift, retention and shared customers on small made-up records."""

from __future__ import annotations

import random

from couponlens.operators import drift, features, history
from couponlens.sources.tables import OFFLINE_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in OFFLINE_COLUMNS)


def made_up_records(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    days = [f"201605{d:02d}" for d in range(1, 8)] + [None, "20160231", "junk"]
    ids = ["1", "2", "3", None]
    return [
        (rng.choice(ids), rng.choice(["7", "07", " 8", "x", None]), rng.choice(["c", "d", None]), "0.9", "1", rng.choice(days), rng.choice(days))
        for _ in range(n)
    ]


def test_history_counts_only_earlier_days(spark):
    rows = made_up_records(1, 150)
    records = spark.createDataFrame(rows, SCHEMA)
    got = history.add_history(records, records)
    valid = {f"201605{d:02d}" for d in range(1, 8)}

    def earlier(row: tuple, column: int, date: int) -> int:
        day = row[5]
        if day not in valid or row[column] is None:
            return 0
        return sum(r[column] == row[column] and r[2] is not None and r[date] in valid and r[date] < day for r in rows)

    want = [(*row, *(earlier(row, column, date) for column in (0, 1, 2) for date in (5, 6))) for row in rows]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_later_records_change_no_history(spark):
    rows = made_up_records(2, 80)
    records = spark.createDataFrame(rows, SCHEMA)
    early = records.where("Date_received <= '20160504'")
    later = spark.createDataFrame([("1", "7", "c", "0.9", "1", "20160504", "20160505")] * 5, SCHEMA)
    before = history.add_history(early, records).collect()
    after = history.add_history(early, records.unionByName(later)).collect()
    assert sorted(before, key=str) == sorted(after, key=str)


def test_use_rate_without_receipts_is_zero(spark):
    counts = spark.createDataFrame([(0, 1, 4, 2, 1, 1)], ", ".join(f"{c} long" for c in history.HISTORY_COUNTS))
    row = history.add_use_rates(counts).first()
    assert [row[c] for c in history.HISTORY_RATES] == [0.0, 0.5, 1.0]


def test_drift_of_empty_sides(spark):
    records = spark.createDataFrame([("1", "2", "3", "0.9", None, "20160301", None)], SCHEMA)
    training = features.training_samples(records)
    scoring = features.scoring_features(records)
    one = {r["feature"]: r for r in drift.feature_drift(training, scoring.limit(0)).collect()}
    assert set(one) == set(features.NUMERIC_FEATURES)
    assert one["discount_rate_f"][1:] == (0.9, None, None)
    none = drift.feature_drift(training.limit(0), scoring.limit(0)).collect()
    assert len(none) == 7 and all(tuple(r)[1:] == (None, None, None) for r in none)
    same = drift.feature_drift(training, scoring).collect()
    assert all(r["max_gap"] == 0 and r["train_mean"] == r["score_mean"] for r in same)
