"""Streaming reads of arriving log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ONLINE_LINES_SCHEMA = "file_name string, line_no bigint, line string, file_time timestamp"
SCORING_RECORDS_SCHEMA = (
    "User_id string, Merchant_id string, Coupon_id string, Discount_rate string, Distance string, Date_received string"
)


def online_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Online log lines as they land, ``files_per_batch`` files per micro-batch, oldest file first."""
    return (
        spark.readStream.schema(ONLINE_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def scoring_record_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Coupon receipts to score as they land."""
    return (
        spark.readStream.schema(SCORING_RECORDS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
