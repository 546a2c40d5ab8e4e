"""Round trips through the sinks: tables, Parquet fallback, CSV export and text reports.

Each job writes its output to a new folder (or table), reads it back and
returns what was read, so the output format itself is what gets checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlens.functions import duck_sql as q
from couponlens.operators import consumption as cons
from couponlens.operators import timing, usage
from couponlens.plans.inputs import offline, online_scan
from couponlens.plans.offline_jobs import time_report_line
from couponlens.plans.online_jobs import (
    CONSUMPTION_TABLE,
    merchant_consumption_counts,
    ratio_report_line,
    save_consumption_table,
)
from couponlens.sources import sinks
from couponlens.sources.workspace import new_output_dir

MERCHANT_POSITIVE_RATIO_TOP10_SQL = cons.MERCHANT_POSITIVE_RATIO_TOP10_SQL
COUPON_TIME_DISTRIBUTION_SQL = timing.COUPON_TIME_DISTRIBUTION_SQL


def merchant_table_roundtrip(spark: SparkSession, data_dir: str, table: str = CONSUMPTION_TABLE) -> DataFrame:
    """Save the merchant counts as a managed table, replacing any earlier one, and read it by name."""
    save_consumption_table(spark, data_dir, table)
    return spark.table(table).select(*cons.CONSUMPTION_SCHEMA.fieldNames())


def merchant_table_parquet_fallback(
    spark: SparkSession, data_dir: str, table: str = CONSUMPTION_TABLE, parquet_dir: str | None = None
) -> DataFrame:
    """Write a Parquet copy of the merchant counts; load by table name, else from the copy."""
    path = parquet_dir or new_output_dir(spark, "merchant_table_parquet_fallback") + f"/{table}.parquet"
    sinks.write_parquet(merchant_consumption_counts(spark, data_dir), path)
    return cons.conform_consumption(sinks.table_or_parquet(spark, table, path))


def merchant_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None, single_file: bool = False) -> DataFrame:
    """Export the merchant counts as CSV with a header, ordered by merchant, and read the export back."""
    path = (out_dir or new_output_dir(spark, "merchant_csv_export")) + "/online_consumption_csv"
    sinks.write_csv(merchant_consumption_counts(spark, data_dir), path, header=True, single_file=single_file)
    return sinks.read_csv(spark, path, cons.CONSUMPTION_SCHEMA)


def coupon_usage_text_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the coupon usage list as ``coupon uses`` lines in ranked order and read it back numbered."""
    path = (out_dir or new_output_dir(spark, "coupon_usage_text_report")) + "/coupon_usage_report"
    counts = usage.coupon_usage_counts(online_scan(spark, data_dir))
    sinks.write_text_report(counts.select(sinks.report_line("coupon", F.col("uses").cast("string")).alias("value")), path)
    return sinks.read_text_report(spark, path)


def merchant_ratio_text_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ten best merchants by positive share, ratios to six decimals, and read it back."""
    path = (out_dir or new_output_dir(spark, "merchant_ratio_text_report")) + "/merchant_ratio_report"
    top = cons.positive_ratio_top(merchant_consumption_counts(spark, data_dir), 10)
    sinks.write_text_report(top.select(ratio_report_line().alias("value")), path)
    return sinks.read_text_report(spark, path)


def time_distribution_text_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-coupon month-third shares as text lines and read them back numbered."""
    path = (out_dir or new_output_dir(spark, "time_distribution_text_report")) + "/coupon_time_report"
    dist = timing.time_distribution(offline(spark, data_dir))
    sinks.write_text_report(dist.select(time_report_line().alias("value")), path)
    return sinks.read_text_report(spark, path)


_USAGE_LINES = f"""WITH {q.ONLINE_SCAN_CTE},
c AS (SELECT coupon, count(*) AS uses FROM online_scan
      WHERE coupon IS NOT NULL AND use_date IS NOT NULL GROUP BY coupon)"""

COUPON_USAGE_TEXT_REPORT_SQL = f"""{_USAGE_LINES}
SELECT row_number() OVER (ORDER BY uses DESC, coupon) AS line_no, coupon || ' ' || uses::VARCHAR AS line FROM c"""

MERCHANT_RATIO_TEXT_REPORT_SQL = f"""SELECT row_number() OVER (ORDER BY pos_ratio DESC, pos_cnt DESC, Merchant_id) AS line_no,
       Merchant_id::VARCHAR || ' ' || printf('%.6f', pos_ratio) || ' ' || pos_cnt::VARCHAR || ' ' || total_cnt::VARCHAR AS line
FROM ({MERCHANT_POSITIVE_RATIO_TOP10_SQL}) t"""

TIME_DISTRIBUTION_TEXT_REPORT_SQL = f"""SELECT row_number() OVER (ORDER BY Coupon_id) AS line_no,
       Coupon_id || ' ' || p_early::VARCHAR || ' ' || p_mid::VARCHAR || ' ' || p_late::VARCHAR AS line
FROM ({COUPON_TIME_DISTRIBUTION_SQL}) t"""
