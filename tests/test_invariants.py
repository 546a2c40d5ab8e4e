"""Laws that tie the jobs together, and results that must not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from couponlens.operators import consumption, model, online_quality, timing, usage
from couponlens.plans import inputs, model_jobs, offline_jobs, online_jobs


def test_shares_sum_to_one(spark, sf001):
    dist = timing.time_distribution(inputs.offline(spark, sf001))
    worst = dist.select(F.max(F.abs(F.col("p_early") + F.col("p_mid") + F.col("p_late") - 1.0))).first()[0]
    assert worst <= 2e-6


def test_usage_total_matches_positive_lines(spark, sf001):
    scanned = inputs.online_scan_with_merchant(spark, sf001)
    valid = scanned.where(F.col("Merchant_id").isNotNull())
    uses = usage.coupon_usage_counts(valid).agg(F.sum("uses")).first()[0]
    positive = consumption.merchant_consumption(scanned).agg(F.sum("Positive")).first()[0]
    assert uses == positive


def test_rejects_account_for_every_line(spark, sf001):
    lines = inputs.online_lines(spark, sf001)
    rejects = dict(tuple(r) for r in online_quality.scan_rejects(lines).collect())
    kept = consumption.merchant_consumption(inputs.online_scan_with_merchant(spark, sf001)).select(
        F.sum(F.col("Negative") + F.col("Normal") + F.col("Positive"))
    ).first()[0]
    classless = inputs.online_scan_with_merchant(spark, sf001).where(
        F.col("Merchant_id").isNotNull() & F.col("coupon").isNull() & F.col("use_date").isNull()
    ).count()
    assert lines.count() - sum(rejects.values()) == kept + classless
    invalid = online_quality.invalid_merchant_values(inputs.online_scan(spark, sf001)).agg(F.sum("lines")).first()[0]
    assert invalid == rejects["bad_merchant"]


def test_monthly_outcomes_cover_training_samples(spark, sf001):
    outcomes = offline_jobs.monthly_receipt_outcomes(spark, sf001).collect()
    for r in outcomes:
        assert r["used_15d"] + r["used_later"] + r["unused"] + r["other"] == r["receipts"]
    before_july = sum(r["receipts"] for r in outcomes if r["month"] < "2016-07")
    assert before_july == offline_jobs.redemption_training_samples(spark, sf001).count()


def test_split_is_complete_and_partition_free(spark, sf001):
    samples = offline_jobs.redemption_training_samples(spark, sf001)
    n = samples.count()
    one = model.assign_side(samples.coalesce(1))
    many = model.assign_side(samples.repartition(7))
    key = ["User_id", "Merchant_id", "Coupon_id", "Date_received", "label", "side"]
    a = one.groupBy(*key).count().collect()
    b = many.groupBy(*key).count().collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    valid = one.where(F.col("side") == "valid").count()
    assert one.count() == n
    assert abs(valid / n - 0.2) <= (0.01 if n >= 10_000 else 0.05)


def test_folds_are_complete(spark, sf001):
    samples = offline_jobs.redemption_training_samples(spark, sf001)
    n = samples.count()
    folds = {r["fold"]: r["count"] for r in model.assign_fold(samples, 5).groupBy("fold").count().collect()}
    assert sorted(folds) == [1, 2, 3, 4, 5] and sum(folds.values()) == n
    for size in folds.values():
        assert abs(size / n - 0.2) <= (0.02 if n >= 10_000 else 0.05)


def test_counts_survive_repartitioning(spark, sf001):
    lines = inputs.online_lines(spark, sf001)
    from couponlens.sources.online import positional_scan

    a = usage.coupon_usage_counts(positional_scan(lines)).collect()
    b = usage.coupon_usage_counts(positional_scan(lines.repartition(13))).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_concentration_consistent_with_counts(spark, sf001):
    row = online_jobs.coupon_usage_concentration(spark, sf001).first()
    counts = online_jobs.coupon_usage_top10(spark, sf001).collect()
    assert row["top_coupon"] == counts[0]["coupon"] and row["top_uses"] == counts[0]["uses"]
    assert abs(row["top10_share"] - sum(r["uses"] for r in counts) / row["redemptions"]) < 1e-12


def test_feature_vectors_layout(spark, sf0001):
    vecs = model_jobs.feature_vectors(spark, sf0001).collect()
    samples = offline_jobs.redemption_training_samples(spark, sf0001).collect()
    numeric = ["discount_rate_f", "is_manjian", "manjian_threshold", "manjian_reduction", "distance_f", "recv_day", "recv_dow"]
    assert len(vecs) == len(samples)
    for v in vecs:
        assert v["n_slots"] == 262151
        assert 1 <= v["hashed_nonzero"] <= v["hashed_total"] <= 3.0
    # The numeric slots carry the samples' own values, row for row as a multiset.
    key = ["User_id", "Coupon_id", "Date_received", *numeric]
    assert sorted((tuple(v[c] for c in key) for v in vecs), key=str) == sorted((tuple(s[c] for c in key) for s in samples), key=str)
    # Each present id adds exactly 1.0 to the hashed slots.
    totals = sorted(v["hashed_total"] for v in vecs)
    wanted = sorted(float(sum(s[c] is not None for c in ["User_id", "Merchant_id", "Coupon_id"])) for s in samples)
    assert totals == wanted


def test_cold_start_counts(spark, sf001):
    rows = {r["id_column"]: r for r in offline_jobs.scoring_cold_start(spark, sf001).collect()}
    n = offline_jobs.scoring_features(spark, sf001).count()
    assert sorted(rows) == ["Coupon_id", "Merchant_id", "User_id"]
    for r in rows.values():
        assert r["receipts"] == n
        assert r["seen_in_training"] + r["new"] == r["receipts"]
        assert 0.0 <= r["share_new"] <= 1.0
