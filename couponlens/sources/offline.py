"""Scans of the offline record log and of the receipts to score.

Offline values are missing when they are NULL, empty text or exactly
``null``; every other value is kept exactly as written (white space, ``NULL``,
junk dates and odd discounts included). The rule is applied once here, in one
projection, and every offline and scoring job starts from these scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from couponlens.functions.rules import missing_to_null
from couponlens.sources.tables import OFFLINE_COLUMNS, SCORING_COLUMNS


def null_token_scan(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Apply the missing rule to the record columns, keeping every row."""
    columns = columns or [c for c in OFFLINE_COLUMNS if c in records.columns]
    return records.select(*[missing_to_null(c).alias(c) for c in columns])


def offline_scan(records: DataFrame) -> DataFrame:
    return null_token_scan(records, OFFLINE_COLUMNS)


def scoring_scan(records: DataFrame) -> DataFrame:
    return null_token_scan(records, SCORING_COLUMNS)


def _null_token_scan_sql(table: str, columns: list[str]) -> str:
    from couponlens.functions.duck_sql import missing

    return "SELECT " + ", ".join(f"{missing(c)} AS {c}" for c in columns) + f" FROM {table}"


# The missing rule as DuckDB SQL over the offline and scoring tables.
OFFLINE_NULL_TOKEN_SCAN_SQL = _null_token_scan_sql("offline_records", OFFLINE_COLUMNS)
SCORING_NULL_TOKEN_SCAN_SQL = _null_token_scan_sql("scoring_records", SCORING_COLUMNS)
