"""Approximate answers stay inside their error bounds against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from couponlens.operators import usage
from couponlens.plans import inputs, offline_jobs, online_jobs


def test_distinct_users_per_merchant(spark, sf001):
    est = {r["Merchant_id"]: r["est_users"] for r in offline_jobs.approx_distinct_users_per_merchant(spark, sf001).collect()}
    exact = {
        r["Merchant_id"]: r["n"]
        for r in inputs.offline(spark, sf001).groupBy("Merchant_id").agg(F.count_distinct("User_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    close = 0
    for m, n in exact.items():
        if n == 0:
            assert est[m] == 0
        assert abs(est[m] - n) <= 0.10 * n
        close += abs(est[m] - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)


def test_heavy_hitters(spark, sf001):
    got = {r["coupon"]: r["est_uses"] for r in online_jobs.approx_coupon_heavy_hitters(spark, sf001).collect()}
    counts = {r["coupon"]: r["uses"] for r in usage.coupon_usage_counts(inputs.online_scan(spark, sf001)).collect()}
    n = sum(counts.values())
    for c, u in counts.items():
        if u >= 0.01 * n:
            assert c in got
        if u < 0.005 * n:
            assert c not in got
    for c, e in got.items():
        assert abs(e - counts[c]) <= 0.005 * n


def test_heavy_hitters_read_the_log_once(spark, sf0001):
    plan = online_jobs.approx_coupon_heavy_hitters(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_lag_quantiles(spark, sf001):
    from couponlens.operators import receipts

    rows = receipts.receipts(inputs.offline(spark, sf001)).where(
        F.col("use_date").isNotNull() & F.col("Merchant_id").isNotNull()
    )
    lags = {}
    for r in rows.select("Merchant_id", "lag_days").collect():
        lags.setdefault(r["Merchant_id"], []).append(r["lag_days"])
    for r in offline_jobs.approx_redemption_lag_quantiles(spark, sf001).collect():
        values = sorted(lags[r["Merchant_id"]])
        assert r["n"] == len(values)
        for q, got in [(0.5, r["lag_p50"]), (0.9, r["lag_p90"])]:
            target = q * len(values)
            slack = max(1, 0.01 * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack + 1


def test_daily_and_total_users(spark, sf001):
    scanned = inputs.online_scan(spark, sf001, extra=True)
    from couponlens.functions.rules import compact_date

    exact = {
        r["day"]: r["n"]
        for r in scanned.withColumn("day", compact_date("use_date")).where(F.col("day").isNotNull())
        .groupBy("day").agg(F.count_distinct("user").alias("n")).collect()
    }
    est = {r["day"]: r["est_users"] for r in online_jobs.approx_daily_online_users(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - n) <= 0.05 * n for d, n in exact.items())
    on = {r[0] for r in scanned.select("user").where(F.col("user").isNotNull()).distinct().collect()}
    off = {r[0] for r in inputs.offline(spark, sf001).select("User_id").where(F.col("User_id").isNotNull()).distinct().collect()}
    row = offline_jobs.approx_total_users(spark, sf001).first()
    for got, want in [(row["est_online"], len(on)), (row["est_offline"], len(off)), (row["est_either"], len(on | off))]:
        assert abs(got - want) <= 0.02 * want
