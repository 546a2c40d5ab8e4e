"""The scans every job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from couponlens.sources.offline import offline_scan, scoring_scan
from couponlens.sources.online import positional_scan, with_merchant_id
from couponlens.sources.tables import OFFLINE_RECORDS, ONLINE_LINES, SCORING_RECORDS, load_table


def online_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, ONLINE_LINES)


def online_scan(spark: SparkSession, data_dir: str, extra: bool = False) -> DataFrame:
    return positional_scan(online_lines(spark, data_dir), extra=extra)


def online_scan_with_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_merchant_id(online_scan(spark, data_dir))


def offline_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, OFFLINE_RECORDS)


def offline(spark: SparkSession, data_dir: str) -> DataFrame:
    return offline_scan(offline_raw(spark, data_dir))


def scoring_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, SCORING_RECORDS)


def scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring_scan(scoring_raw(spark, data_dir))
