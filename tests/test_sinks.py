"""Round trips through the sinks, on small rows built here (odd rows included)."""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark.sql import functions as F

from couponlens.operators.consumption import CONSUMPTION_SCHEMA
from couponlens.sources import sinks

ROWS = [(10001, 1440, 9618, 151), (9, 0, 0, 2), (-5, 0, 0, 0), (2147483647, 3, 2, 1)]


def test_text_report_keeps_order_across_parts(spark, tmp_dir):
    # Lines with spaces, an empty coupon and non-ASCII text, ranked over several partitions and part files.
    lines = [f"c{i:04d}" for i in range(2500)] + [" 7", "fixed  3", "优惠 1", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "k long, value string").repartition(5)
    ordered = df.orderBy("k").select("value")
    sinks.write_text_report(ordered, f"{tmp_dir}/r", lines_per_file=300)
    back = sinks.read_text_report(spark, f"{tmp_dir}/r").orderBy("line_no").collect()
    assert [r["line_no"] for r in back] == list(range(1, len(lines) + 1))
    assert [r["line"] for r in back] == lines


def test_text_report_rewrite_replaces(spark, tmp_dir):
    path = f"{tmp_dir}/r"
    sinks.write_text_report(spark.createDataFrame([("a",), ("b",)], "value string"), path)
    sinks.write_text_report(spark.createDataFrame([("c",)], "value string"), path)
    assert [tuple(r) for r in sinks.read_text_report(spark, path).collect()] == [(1, "c")]


def test_csv_round_trip(spark, tmp_dir):
    df = spark.createDataFrame(ROWS, CONSUMPTION_SCHEMA).orderBy("Merchant_id")
    for single in (False, True):
        path = f"{tmp_dir}/csv-{single}"
        sinks.write_csv(df, path, header=True, single_file=single)
        back = sinks.read_csv(spark, path, CONSUMPTION_SCHEMA)
        assert sorted(map(tuple, back.collect())) == sorted(ROWS)
        first = spark.read.text(path).where(F.col("value").startswith("Merchant_id")).count()
        assert first >= 1
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in CONSUMPTION_SCHEMA]


def test_table_save_twice_and_fallback(spark, tmp_dir):
    df = spark.createDataFrame(ROWS, CONSUMPTION_SCHEMA)
    sinks.save_table(df, "t_roundtrip")
    sinks.save_table(df, "t_roundtrip")
    assert sorted(map(tuple, spark.table("t_roundtrip").collect())) == sorted(ROWS)
    copy = f"{tmp_dir}/copy.parquet"
    sinks.write_parquet(df, copy)
    assert sorted(map(tuple, sinks.table_or_parquet(spark, "t_absent", copy).collect())) == sorted(ROWS)
    assert sinks.table_or_parquet(spark, "t_roundtrip", copy).count() == len(ROWS)


SECOND_SESSION = """
import sys
from pyspark.sql import SparkSession
from couponlens.sources.sinks import save_table
warehouse, rows = sys.argv[1], int(sys.argv[2])
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", warehouse).getOrCreate())
save_table(spark.range(rows), "couponlens.numbers")
save_table(spark.range(rows), "couponlens.numbers")
print("rows", spark.table("couponlens.numbers").count())
"""


def test_table_is_saved_by_sessions_that_share_a_warehouse(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    path = os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])
    for rows in (3, 5):
        run = subprocess.run(
            [sys.executable, "-c", SECOND_SESSION, str(tmp_path / "warehouse"), str(rows)],
            capture_output=True, text=True, timeout=300, env=os.environ | {"PYTHONPATH": path},
        )
        assert f"rows {rows}" in run.stdout, run.stderr[-2000:]
