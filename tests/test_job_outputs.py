"""The files each job writes: reports line by line, the CSV export and the saved table."""

from __future__ import annotations

from couponlens.operators import consumption
from couponlens.plans import export_jobs, offline_jobs, online_jobs
from couponlens.sources import sinks
from tests.conftest import duck_over, rows_match


def _report(spark, path):
    return [tuple(r) for r in sinks.read_text_report(spark, path).orderBy("line_no").collect()]


def test_coupon_usage_reports(spark, sf001, tmp_dir):
    online_jobs.coupon_usage_counts(spark, sf001, out_dir=tmp_dir)
    want = duck_over(sf001).execute(export_jobs.COUPON_USAGE_TEXT_REPORT_SQL + " ORDER BY line_no").fetchall()
    assert _report(spark, f"{tmp_dir}/coupon_usage_report") == [tuple(r) for r in want]
    assert _report(spark, f"{tmp_dir}/coupon_usage_top10_report") == [tuple(r) for r in want[:10]]


def test_merchant_consumption_outputs(spark, sf001, tmp_dir):
    online_jobs.merchant_consumption(spark, sf001, out_dir=tmp_dir)
    want = duck_over(sf001).execute(consumption.MERCHANT_CONSUMPTION_SQL).fetchall()
    rows_match([tuple(r) for r in spark.table(online_jobs.CONSUMPTION_TABLE).collect()], want)
    csv = sinks.read_csv(spark, f"{tmp_dir}/online_consumption_csv", consumption.CONSUMPTION_SCHEMA)
    rows_match([tuple(r) for r in csv.collect()], want)
    header_lines = spark.read.text(f"{tmp_dir}/online_consumption_csv").where("value = 'Merchant_id,Negative,Normal,Positive'")
    assert header_lines.count() >= 1
    head = [line for _, line in _report(spark, f"{tmp_dir}/online_consumption_head10_report")]
    assert head == [" ".join(str(v) for v in r) for r in want[:10]]


def test_time_and_ratio_reports(spark, sf001, tmp_dir):
    offline_jobs.coupon_time_distribution(spark, sf001, out_dir=f"{tmp_dir}/t")
    want = duck_over(sf001).execute(export_jobs.TIME_DISTRIBUTION_TEXT_REPORT_SQL + " ORDER BY line_no").fetchall()
    assert _report(spark, f"{tmp_dir}/t/coupon_time_report") == [tuple(r) for r in want]
    online_jobs.merchant_positive_ratio_top10(spark, sf001, out_dir=f"{tmp_dir}/r")
    want = duck_over(sf001).execute(export_jobs.MERCHANT_RATIO_TEXT_REPORT_SQL + " ORDER BY line_no").fetchall()
    assert _report(spark, f"{tmp_dir}/r/merchant_ratio_report") == [tuple(r) for r in want]
