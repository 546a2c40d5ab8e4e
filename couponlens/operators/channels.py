"""Online and offline side by side: merchants and customers active in both channels.

Each side is aggregated to one row per key before the join, so the join
shuffles one row per merchant or user and a hot key costs no more than any
other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlens.functions import duck_sql as q
from couponlens.functions.rules import compact_date, lag_days, merchant_int
from couponlens.sources.online import is_redemption


def merchant_channel_summary(consumption: DataFrame, receipt_rows: DataFrame) -> DataFrame:
    """Online consumption counts next to offline receipts and uses, per integer merchant."""
    offline = (
        receipt_rows.withColumn("_mid", merchant_int("Merchant_id"))
        .where(F.col("_mid").isNotNull())
        .groupBy(F.col("_mid").alias("Merchant_id"))
        .agg(
            F.count(F.lit(1)).alias("offline_receipts"),
            F.count_if(F.col("label") == F.lit(1.0)).alias("offline_used_15d"),
        )
    )
    online = consumption.select(
        "Merchant_id",
        F.col("Negative").alias("online_negative"),
        F.col("Normal").alias("online_normal"),
        F.col("Positive").alias("online_positive"),
    )
    joined = online.join(offline, "Merchant_id", "full_outer")
    counts = ["online_negative", "online_normal", "online_positive", "offline_receipts", "offline_used_15d"]
    return joined.select("Merchant_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def cross_channel_users(scanned_online: DataFrame, offline_scanned: DataFrame, horizon_days: int = 15) -> DataFrame:
    """Users found in both logs with their online lines and redemptions and offline receipts and uses.

    Each side is one grouped pass: online lines per user, and per offline
    user (any record) the receipts and uses within the horizon as
    conditional counts; the two per-user tables are then joined.
    """
    online = scanned_online.where(F.col("user").isNotNull()).groupBy(F.col("user").alias("User_id")).agg(
        F.count(F.lit(1)).alias("online_lines"),
        F.count_if(is_redemption()).alias("online_redemptions"),
    )
    recv = compact_date("Date_received")
    receipt = F.col("Coupon_id").isNotNull() & recv.isNotNull()
    used = receipt & lag_days(recv, compact_date("Date")).between(0, horizon_days)
    offline = offline_scanned.where(F.col("User_id").isNotNull()).groupBy("User_id").agg(
        F.count_if(receipt).alias("offline_receipts"),
        F.count_if(used).alias("offline_used_15d"),
    )
    return online.join(offline, "User_id", "inner").select(
        "User_id", "online_lines", "online_redemptions", "offline_receipts", "offline_used_15d"
    )


MERCHANT_CHANNEL_SUMMARY_SQL = f"""WITH {q.ONLINE_SCAN_CTE}, {q.CONSUMPTION_CTE}, {q.RECEIPTS_CTE},
off AS (SELECT {q.merchant_int('Merchant_id')} AS Merchant_id, count(*) AS offline_receipts,
               count(*) FILTER (WHERE label = 1.0) AS offline_used_15d
        FROM receipts WHERE {q.merchant_int('Merchant_id')} IS NOT NULL GROUP BY 1)
SELECT coalesce(c.Merchant_id, o.Merchant_id) AS Merchant_id,
       coalesce(c.Negative, 0) AS online_negative, coalesce(c.Normal, 0) AS online_normal,
       coalesce(c.Positive, 0) AS online_positive,
       coalesce(o.offline_receipts, 0) AS offline_receipts, coalesce(o.offline_used_15d, 0) AS offline_used_15d
FROM consumption c FULL OUTER JOIN off o ON c.Merchant_id = o.Merchant_id"""

CROSS_CHANNEL_USERS_SQL = f"""WITH {q.ONLINE_SCAN_CTE}, {q.RECEIPTS_CTE},
onl AS (SELECT user_text AS User_id, count(*) AS online_lines,
               count(*) FILTER (WHERE coupon IS NOT NULL AND use_date IS NOT NULL) AS online_redemptions
        FROM online_scan WHERE user_text IS NOT NULL GROUP BY 1),
offu AS (SELECT DISTINCT User_id FROM offline_clean WHERE User_id IS NOT NULL),
offr AS (SELECT User_id, count(*) AS offline_receipts, count(*) FILTER (WHERE label = 1.0) AS offline_used_15d
         FROM receipts GROUP BY 1)
SELECT onl.User_id, online_lines, online_redemptions,
       coalesce(offline_receipts, 0) AS offline_receipts, coalesce(offline_used_15d, 0) AS offline_used_15d
FROM onl JOIN offu ON onl.User_id = offu.User_id LEFT JOIN offr ON onl.User_id = offr.User_id"""
