"""Streaming jobs over small landed files equal the batch jobs over the same lines."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from couponlens.operators import consumption, online_quality, usage
from couponlens.sources.online import positional_scan, with_merchant_id
from couponlens.streaming import jobs
from couponlens.streaming.sources import online_line_stream

HEADER = "User_id,Merchant_id,Action,Coupon_id,Discount_rate,Date_received,Date"

# Three made-up weekly files; the third arrives late and repeats a line of the first.
FILES = [
    ("w1.csv", dt.datetime(2016, 1, 8), [HEADER, "1,45045,1,fixed,fixed,null,20160104", "2,100,0,null,null,null,20160105",
                                         "3,100,2,7,0.9,20160105,null", "4,n/a,1,fixed,fixed,null,20160106", "5,100,1"]),
    ("w2.csv", dt.datetime(2016, 1, 15), [HEADER, "1,45045,1,fixed,fixed,null,20160111", "6, 45045 ,1,8,10:1,20160110,20160112",
                                          HEADER, "7,0045045,1,Fixed,fixed,null,20160113"]),
    ("w3.csv", dt.datetime(2016, 2, 20), [HEADER, "1,45045,1,fixed,fixed,null,20160104", "8,101,1,7,0.9,20160101,2016-01-02",
                                          "9,101,1,7,0.9,20160101,"]),
]


def _land(spark, folder, files):
    """Write each file as one Parquet file in the landing folder, in arrival order."""
    landing = f"{folder}/landing"
    os.makedirs(landing, exist_ok=True)
    for name, arrived, lines in files:
        seq = len(os.listdir(landing))
        rows = [(name, n + 1, line, arrived) for n, line in enumerate(lines)]
        staging = f"{folder}/staging-{seq}"
        spark.createDataFrame(rows, "file_name string, line_no bigint, line string, file_time timestamp").coalesce(1).write.parquet(staging)
        part = next(p for p in os.listdir(staging) if p.endswith(".parquet"))
        target = f"{landing}/{seq:04d}.parquet"
        os.rename(f"{staging}/{part}", target)
        os.utime(target, (1_600_000_000 + seq, 1_600_000_000 + seq))


def _batch_lines(spark, files):
    rows = [(name, n + 1, line, arrived) for name, arrived, lines in files for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, file_time timestamp")


def test_counts_and_restart(spark, tmp_dir):
    _land(spark, tmp_dir, FILES[:2])
    stream = online_line_stream(spark, f"{tmp_dir}/landing")
    jobs.start_coupon_usage_counts(stream, f"{tmp_dir}/out", f"{tmp_dir}/ckpt").awaitTermination()
    _land(spark, tmp_dir, FILES[2:])
    jobs.start_coupon_usage_counts(online_line_stream(spark, f"{tmp_dir}/landing"), f"{tmp_dir}/out", f"{tmp_dir}/ckpt").awaitTermination()
    # A rerun with no new files changes nothing.
    jobs.start_coupon_usage_counts(online_line_stream(spark, f"{tmp_dir}/landing"), f"{tmp_dir}/out", f"{tmp_dir}/ckpt").awaitTermination()
    got = sorted(map(tuple, jobs.read_coupon_usage_counts(spark, f"{tmp_dir}/out").collect()))
    want = sorted(map(tuple, usage.coupon_usage_counts(positional_scan(_batch_lines(spark, FILES))).collect()))
    assert got == want


def test_running_totals_have_a_part_for_each_core(spark, tmp_dir):
    _land(spark, tmp_dir, FILES)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        query = jobs.start_coupon_usage_counts(online_line_stream(spark, f"{tmp_dir}/landing"), f"{tmp_dir}/out", f"{tmp_dir}/ckpt")
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "100"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = {state["numShufflePartitions"] for p in query.recentProgress for state in json.loads(p.json)["stateOperators"]}
    assert parts == {max(8, spark.sparkContext.defaultParallelism)}


def test_upsert_leaves_one_file_for_each_bucket(spark):
    table = "couponlens.upserted_buckets"
    jobs.create_merchant_table(spark, table, buckets=4)
    for first in (0, 500):
        ids = spark.range(first, first + 1000, numPartitions=8).select(F.col("id").cast("int").alias("Merchant_id"))
        changed = ids.select("Merchant_id", *[F.lit(first).cast("bigint").alias(c) for c in ("Negative", "Normal", "Positive")])
        jobs.upsert_merchants(spark, changed, table, buckets=4)
    rows = jobs.read_merchant_table(spark, table)
    assert {tuple(r) for r in rows.collect()} == {(i, *[0 if i < 500 else 500] * 3) for i in range(1500)}
    assert rows.count() == 1500 and len(spark.table(table).inputFiles()) == 4


def test_merchant_upsert_and_top10(spark, tmp_dir):
    _land(spark, tmp_dir, FILES)
    jobs.create_merchant_table(spark, "stream_merchants")
    jobs.start_merchant_consumption_upsert(
        online_line_stream(spark, f"{tmp_dir}/landing"), f"{tmp_dir}/ckpt", table="stream_merchants", top_dir=f"{tmp_dir}/top"
    ).awaitTermination()
    got = jobs.read_merchant_table(spark, "stream_merchants")
    assert got.groupBy("Merchant_id").count().where("count > 1").count() == 0
    want = consumption.merchant_consumption(with_merchant_id(positional_scan(_batch_lines(spark, FILES))))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    top = [tuple(r) for r in jobs.read_top10_merchants(spark, f"{tmp_dir}/top").collect()]
    assert top == [tuple(r) for r in consumption.positive_ratio_top(want, 10).collect()]


def test_file_totals_cover_files_that_arrive_in_parts(spark, tmp_dir):
    name, arrived, lines = FILES[0]
    first, second = (name, arrived, lines[:3]), (name, arrived, lines[3:])
    _land(spark, tmp_dir, [first, *FILES[1:], second])
    landing = f"{tmp_dir}/landing"
    for _ in range(2):
        jobs.start_file_audit(online_line_stream(spark, landing), f"{tmp_dir}/audit", f"{tmp_dir}/c1").awaitTermination()
    jobs.start_late_lines(online_line_stream(spark, landing), f"{tmp_dir}/late", f"{tmp_dir}/c2").awaitTermination()
    whole = _batch_lines(spark, FILES)
    for out, want in (
        ("audit", online_quality.file_audit(whole)),
        ("late", online_quality.late_lines(positional_scan(whole, extra=True))),
    ):
        got = jobs.read_file_totals(spark, f"{tmp_dir}/{out}")
        assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_watermark_ignores_future_dates_and_drops_late_lines(spark, tmp_dir):
    # Made-up files: a use dated 2099, then one of a day that is still open, and at last one of a day closed by March.
    # Lines are dropped from the second batch after the one that closed their day.
    def file(name, arrived, *days):
        return name, arrived, [HEADER, *(f"1,2,1,fixed,fixed,null,{day}" for day in days)]

    _land(spark, tmp_dir, [
        file("a.csv", dt.datetime(2016, 1, 8), "20160104", "20991231"),
        file("b.csv", dt.datetime(2016, 1, 15), "20160104", "20160111"),
        file("c.csv", dt.datetime(2016, 3, 8), "20160301"),
        file("d.csv", dt.datetime(2016, 3, 15), "20160302"),
        file("e.csv", dt.datetime(2016, 3, 22), "20160104"),
    ])
    query = jobs.start_watermarked_daily_redemptions(
        online_line_stream(spark, f"{tmp_dir}/landing"), f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    )
    query.awaitTermination()
    closed = {r["day"]: r["redemptions"] for r in spark.read.parquet(f"{tmp_dir}/out").collect()}
    assert closed == {dt.date(2016, 1, 4): 2, dt.date(2016, 1, 11): 1}
    assert sum(p.observedMetrics["use_days"]["future_dated"] for p in query.recentProgress if p.numInputRows) == 1


def test_daily_redemptions_count_late_lines(spark, tmp_dir):
    _land(spark, tmp_dir, FILES)
    jobs.start_daily_redemptions(online_line_stream(spark, f"{tmp_dir}/landing"), f"{tmp_dir}/out", f"{tmp_dir}/ckpt").awaitTermination()
    got = {r["day"]: (r["redemptions"], r["fixed_redemptions"]) for r in jobs.read_daily_redemptions(spark, f"{tmp_dir}/out").collect()}
    assert got[dt.date(2016, 1, 4)] == (2, 2)
    assert got[dt.date(2016, 1, 13)] == (1, 0)


def test_snapshots_give_the_same_counts(spark, tmp_dir):
    _land(spark, tmp_dir, FILES)
    jobs.start_coupon_usage_counts(
        online_line_stream(spark, f"{tmp_dir}/landing"), f"{tmp_dir}/out", f"{tmp_dir}/ckpt", snapshot_every=2
    ).awaitTermination()
    assert os.path.isdir(f"{tmp_dir}/out/_snapshots/upto=1")
    got = sorted(map(tuple, jobs.read_coupon_usage_counts(spark, f"{tmp_dir}/out").collect()))
    want = sorted(map(tuple, usage.coupon_usage_counts(positional_scan(_batch_lines(spark, FILES))).collect()))
    assert got == want


def test_local_checkpoints_are_renamed_without_other_processes(spark, tmp_dir):
    _land(spark, tmp_dir, FILES[:1])
    seen = []

    def note(batch, _):
        seen.append((batch.count(), batch.sparkSession.conf.get(jobs.CHECKPOINT_FILES_CONF, None)))

    counts = jobs.coupon_counts(online_line_stream(spark, f"{tmp_dir}/landing"))
    jobs._start(counts, "settings", f"{tmp_dir}/ckpt", None, batch_fn=note).awaitTermination()
    assert seen == [(1, jobs.LOCAL_CHECKPOINT_FILES)]
    assert spark.conf.get(jobs.CHECKPOINT_FILES_CONF, None) is None
