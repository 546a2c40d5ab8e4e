"""Physical plan checks: no Python in the data path, top-k without a full sort, pruned scans."""

from __future__ import annotations

import pytest

from couponlens.plans import offline_jobs, online_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        online_jobs.coupon_usage_top10,
        online_jobs.merchant_consumption_head10,
        online_jobs.merchant_top_used_coupons,
        offline_jobs.merchant_top_coupons,
        offline_jobs.coupon_time_distribution_counts,
        offline_jobs.redemption_training_samples,
        online_jobs.online_file_audit,
    ],
)
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("job", [online_jobs.coupon_usage_top10, online_jobs.merchant_consumption_head10])
def test_top_k_is_take_ordered(spark, sf0001, job):
    assert "TakeOrderedAndProject" in _plan(job(spark, sf0001))


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(offline_jobs.coupon_time_distribution_counts(spark, sf0001))
    assert "ReadSchema: struct<Coupon_id:string,Date:string>" in plan


def test_online_scan_reads_only_line(spark, sf0001):
    plan = _plan(online_jobs.coupon_usage_top10(spark, sf0001))
    assert "ReadSchema: struct<line:string>" in plan


def test_top_k_per_group_limits_before_shuffle(spark, sf0001):
    plan = _plan(online_jobs.merchant_top_used_coupons(spark, sf0001))
    assert "WindowGroupLimit" in plan
