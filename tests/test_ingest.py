"""Ingest jobs keep or quarantine every row: nothing is lost and nothing is counted twice."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from couponlens.operators import online_quality
from couponlens.plans import inputs, offline_jobs, online_jobs


def test_online_ingest_accounts_for_every_line(spark, odd, tmp_dir):
    typed = online_jobs.online_log_ingest(spark, odd, out_dir=tmp_dir)
    quarantine = online_jobs.read_online_quarantine(spark, tmp_dir)
    lines = inputs.online_lines(spark, odd)
    rejects = dict(tuple(r) for r in online_quality.scan_rejects(lines).collect())
    assert typed.count() + quarantine.count() + rejects["header"] == lines.count()
    reasons = {r["reason"]: r["count"] for r in quarantine.groupBy("reason").count().collect()}
    assert reasons.get("short", 0) == rejects["short"] and reasons.get("bad_merchant", 0) == rejects["bad_merchant"]
    assert typed.where(F.col("Merchant_id").isNull()).count() == 0
    assert spark.read.parquet(f"{tmp_dir}/online_ingest").where("outcome = 'typed' and line is not null").isEmpty()
    assert quarantine.where(F.col("line").isNull()).isEmpty()


def test_offline_ingest_accounts_for_every_row(spark, odd, tmp_dir):
    typed = offline_jobs.offline_log_ingest(spark, odd, out_dir=tmp_dir)
    quarantine = offline_jobs.read_offline_quarantine(spark, tmp_dir)
    assert typed.count() + quarantine.count() == inputs.offline_raw(spark, odd).count()
    assert quarantine.where(F.col("failing_column").isNull()).count() == 0
    months = {r[0] for r in typed.select("recv_month").distinct().collect()}
    assert all(m is None or (len(m) == 7 and m[4] == "-") for m in months)


def test_ingest_writes_both_outcomes_without_sorting(spark, sf0001, tmp_dir, monkeypatch):
    name, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    before = spark.conf.get(name)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *args: seen.append(spark.conf.get(name)) or write(*args))
    online_jobs.online_log_ingest(spark, sf0001, tmp_dir)
    assert seen == ["2"] and spark.conf.get(name) == before
