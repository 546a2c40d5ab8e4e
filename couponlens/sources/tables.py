"""Loading the log tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Only the columns a job selects are read: the scans below stay lazy, so
Catalyst prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ONLINE_LINES = "online_lines"
OFFLINE_RECORDS = "offline_records"
SCORING_RECORDS = "scoring_records"

OFFLINE_COLUMNS = ["User_id", "Merchant_id", "Coupon_id", "Discount_rate", "Distance", "Date_received", "Date"]
SCORING_COLUMNS = OFFLINE_COLUMNS[:-1]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one log table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
