"""Merchant consumption: negative, normal and positive online lines per merchant.

Each scanned line is negative (coupon received, never used), normal (purchase
without coupon), positive (coupon used) or in no class. Lines whose merchant
is not a valid 32-bit integer are dropped; a merchant whose lines are all
classless stays with 0, 0, 0. The three counts come from one aggregation pass
with a partial aggregate before the shuffle, so merchant 45045 (a tenth of the
lines) costs one row per task in the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from couponlens.functions import duck_sql as q
from couponlens.operators.ranking import global_row_number
from couponlens.sources.online import consumption_class

CONSUMPTION_SCHEMA = StructType(
    [
        StructField("Merchant_id", IntegerType(), False),
        StructField("Negative", LongType(), False),
        StructField("Normal", LongType(), False),
        StructField("Positive", LongType(), False),
    ]
)

def ratio_order() -> list:
    """Sort order of the ranking."""
    return [F.desc("pos_ratio"), F.desc("pos_cnt"), F.asc("Merchant_id")]


def consumption_classes(scanned: DataFrame) -> DataFrame:
    """``file_name, line_no, class`` for every scanned line, no merchant check."""
    return scanned.select("file_name", "line_no", consumption_class().alias("class"))


def count_consumption(scanned_with_merchant: DataFrame) -> DataFrame:
    """``Merchant_id, Negative, Normal, Positive`` per valid merchant, in no order."""
    c, d = F.col("coupon"), F.col("use_date")
    counts = (
        scanned_with_merchant.where(F.col("Merchant_id").isNotNull())
        .groupBy("Merchant_id")
        .agg(
            F.count_if(c.isNotNull() & d.isNull()).alias("Negative"),
            F.count_if(c.isNull() & d.isNotNull()).alias("Normal"),
            F.count_if(c.isNotNull() & d.isNotNull()).alias("Positive"),
        )
    )
    return conform_consumption(counts)


def merchant_consumption(scanned_with_merchant: DataFrame) -> DataFrame:
    """``Merchant_id, Negative, Normal, Positive`` per valid merchant, ordered by merchant."""
    return count_consumption(scanned_with_merchant).orderBy("Merchant_id")


def conform_consumption(df: DataFrame) -> DataFrame:
    """Give per-merchant counts the table's fixed types: int merchant, bigint counts."""
    return df.select(
        F.col("Merchant_id").cast("int").alias("Merchant_id"),
        F.coalesce(F.col("Negative").cast("bigint"), F.lit(0)).alias("Negative"),
        F.coalesce(F.col("Normal").cast("bigint"), F.lit(0)).alias("Normal"),
        F.coalesce(F.col("Positive").cast("bigint"), F.lit(0)).alias("Positive"),
    )


def positive_ratio(table: DataFrame) -> DataFrame:
    """Share of positive lines among classified lines, per merchant with any classified line.

    The denominator includes purchases without a coupon; the ratio is not rounded.
    """
    total = F.col("Negative") + F.col("Normal") + F.col("Positive")
    return table.where(total > 0).select(
        F.col("Merchant_id"),
        (F.col("Positive").cast("double") / total.cast("double")).alias("pos_ratio"),
        F.col("Positive").cast("bigint").alias("pos_cnt"),
        total.cast("bigint").alias("total_cnt"),
    )


def positive_ratio_top(table: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` merchants with the highest positive share, ties by count then merchant id."""
    return positive_ratio(table).orderBy(*ratio_order()).limit(k)


def positive_ratio_ranking(table: DataFrame) -> DataFrame:
    """Every merchant with its distinct 1-based rank in the positive-share order."""
    return global_row_number(positive_ratio(table), ratio_order(), "rank")


def merchant_head(table: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` merchants with the lowest ids."""
    return table.orderBy("Merchant_id").limit(k)


CONSUMPTION_CLASSES_SQL = f"""WITH {q.ONLINE_SCAN_CTE}
SELECT file_name, line_no,
       CASE WHEN coupon IS NOT NULL AND use_date IS NULL THEN 'negative'
            WHEN coupon IS NULL AND use_date IS NOT NULL THEN 'normal'
            WHEN coupon IS NOT NULL AND use_date IS NOT NULL THEN 'positive'
            ELSE 'none' END AS class
FROM online_scan"""

MERCHANT_CONSUMPTION_SQL = f"""WITH {q.ONLINE_SCAN_CTE}, {q.CONSUMPTION_CTE}
SELECT * FROM consumption ORDER BY Merchant_id"""

MERCHANT_CONSUMPTION_HEAD10_SQL = f"""WITH {q.ONLINE_SCAN_CTE}, {q.CONSUMPTION_CTE}
SELECT * FROM consumption ORDER BY Merchant_id LIMIT 10"""

MERCHANT_POSITIVE_RATIO_SQL = f"""WITH {q.ONLINE_SCAN_CTE}, {q.CONSUMPTION_CTE},
r AS (SELECT Merchant_id, Positive / (Negative + Normal + Positive) AS pos_ratio,
             Positive AS pos_cnt, Negative + Normal + Positive AS total_cnt
      FROM consumption WHERE Negative + Normal + Positive > 0)
SELECT *, (row_number() OVER (ORDER BY pos_ratio DESC, pos_cnt DESC, Merchant_id))::INTEGER AS rank FROM r"""

MERCHANT_POSITIVE_RATIO_TOP10_SQL = f"""SELECT Merchant_id, pos_ratio, pos_cnt, total_cnt
FROM ({MERCHANT_POSITIVE_RATIO_SQL}) r WHERE rank <= 10 ORDER BY rank"""
