"""The batch run writes every output, each with the rows of its query."""

from __future__ import annotations

import os

import pytest

from couponlens.operators import model
from couponlens.plans import batch, model_jobs, offline_jobs, online_jobs


def fail(*_, **__):
    raise RuntimeError("made to fail")


def test_batch_run_outputs(spark, sf0001, tmp_dir):
    rows = {r["output"]: r["rows"] for r in batch.lab_batch_run(spark, sf0001, out_dir=tmp_dir).collect()}
    coupons = online_jobs.coupon_usage_counts(spark, sf0001).count()
    merchants = online_jobs.merchant_consumption_counts(spark, sf0001).count()
    assert rows["coupon_usage_report"] == coupons
    assert rows["coupon_usage_top10_report"] == min(10, coupons)
    assert rows["online_consumption_table"] == merchants == rows["online_consumption_csv"]
    assert rows["online_consumption_head10_report"] == min(10, merchants)
    assert rows["coupon_time_report"] == offline_jobs.coupon_time_distribution_counts(spark, sf0001).count()
    assert rows["merchant_ratio_report"] == online_jobs.merchant_positive_ratio_top10(spark, sf0001).count()
    assert rows["predictions_csv"] == offline_jobs.scoring_features(spark, sf0001).count()


def test_batch_rerun_replaces_outputs(spark, sf0001, tmp_dir):
    first = {r["output"]: r["rows"] for r in batch.lab_batch_run(spark, sf0001, out_dir=tmp_dir).collect()}
    second = {r["output"]: r["rows"] for r in batch.lab_batch_run(spark, sf0001, out_dir=tmp_dir).collect()}
    assert first == second


def test_failure_ends_the_batch(spark, sf0001, tmp_dir, monkeypatch):
    monkeypatch.setattr(offline_jobs, "coupon_time_distribution", fail)
    with pytest.raises(RuntimeError, match="made to fail"):
        batch.lab_batch_run(spark, sf0001, out_dir=tmp_dir)
    assert set(os.listdir(tmp_dir)) == {"coupon_usage_counts", "merchant_consumption"}


def test_no_predictions_if_validation_fails(spark, sf0001, tmp_dir, monkeypatch):
    monkeypatch.setattr(model, "validation_run", fail)
    with pytest.raises(RuntimeError, match="made to fail"):
        model_jobs.validate_and_predict(spark, sf0001, tmp_dir)
    assert not os.listdir(tmp_dir)
