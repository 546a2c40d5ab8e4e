"""When in the month coupons are redeemed: early (days 1-10), mid (11-20) and late (21-31).

The use date is the offline ``Date`` parsed by the date rule; the receipt
date plays no part. Shares are rounded half up to six decimals from the exact
fraction, using integer arithmetic, so no binary rounding error can move a
share across a rounding boundary; each share is rounded on its own and the
three may sum to 0.999999 or 1.000001.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponlens.functions import duck_sql as q
from couponlens.functions.rules import compact_date

EARLY_LAST_DAY = 10
MID_LAST_DAY = 20


def share6(num: str, den: str) -> Column:
    """``num / den`` rounded half up to six decimals, computed exactly on integers."""
    return F.expr(f"CAST((`{num}` * 2000000 + `{den}`) div (2 * `{den}`) AS DOUBLE) / 1000000D")


def used_coupon_days(scanned: DataFrame) -> DataFrame:
    """Redeemed coupon rows with their use date: ``Coupon_id, use_date, d`` (day of month)."""
    used = scanned.select("Coupon_id", compact_date("Date").alias("use_date")).where(
        F.col("Coupon_id").isNotNull() & F.col("use_date").isNotNull()
    )
    return used.withColumn("d", F.dayofmonth("use_date"))


def _third_counts(day: Column, early: int, mid: int) -> list[Column]:
    return [
        F.count_if(day <= early).alias("n_early"),
        F.count_if((day > early) & (day <= mid)).alias("n_mid"),
        F.count_if(day > mid).alias("n_late"),
    ]


def time_distribution_counts(
    scanned: DataFrame, early: int = EARLY_LAST_DAY, mid: int = MID_LAST_DAY
) -> DataFrame:
    """Per coupon: redemptions in each third of the month and in total."""
    return used_coupon_days(scanned).groupBy("Coupon_id").agg(
        *_third_counts(F.col("d"), early, mid), F.count(F.lit(1)).alias("total_used")
    )


def _shares(counts: DataFrame, total: str) -> list[Column]:
    return [
        share6("n_early", total).alias("p_early"),
        share6("n_mid", total).alias("p_mid"),
        share6("n_late", total).alias("p_late"),
    ]


def time_distribution(
    scanned: DataFrame, early: int = EARLY_LAST_DAY, mid: int = MID_LAST_DAY, keep_total: bool = False
) -> DataFrame:
    """Per coupon: shares of redemptions early, mid and late in the month, ordered by coupon text."""
    counts = time_distribution_counts(scanned, early, mid)
    cols = ["Coupon_id", *_shares(counts, "total_used")]
    if keep_total:
        cols.append("total_used")
    return counts.select(*cols).orderBy("Coupon_id")


def monthly_time_distribution(
    scanned: DataFrame, early: int = EARLY_LAST_DAY, mid: int = MID_LAST_DAY
) -> DataFrame:
    """The three shares per coupon and ``yyyy-MM`` month of use."""
    counts = (
        used_coupon_days(scanned)
        .groupBy("Coupon_id", F.date_format("use_date", "yyyy-MM").alias("month"))
        .agg(*_third_counts(F.col("d"), early, mid), F.count(F.lit(1)).alias("used"))
    )
    return counts.select("Coupon_id", "month", "used", *_shares(counts, "used"))


_USED = f"""{q.OFFLINE_DATED_CTE},
used AS (SELECT Coupon_id, use_date, dayofmonth(use_date) AS d FROM offline_dated
         WHERE Coupon_id IS NOT NULL AND use_date IS NOT NULL)"""

COUPON_TIME_DISTRIBUTION_COUNTS_SQL = f"""WITH {_USED}
SELECT Coupon_id, count(*) FILTER (WHERE d <= 10) AS n_early,
       count(*) FILTER (WHERE d > 10 AND d <= 20) AS n_mid,
       count(*) FILTER (WHERE d > 20) AS n_late, count(*) AS total_used
FROM used GROUP BY Coupon_id"""

COUPON_TIME_DISTRIBUTION_SQL = f"""SELECT Coupon_id, {q.share6('n_early', 'total_used')} AS p_early,
       {q.share6('n_mid', 'total_used')} AS p_mid, {q.share6('n_late', 'total_used')} AS p_late
FROM ({COUPON_TIME_DISTRIBUTION_COUNTS_SQL}) c ORDER BY Coupon_id"""

MONTHLY_COUPON_TIME_DISTRIBUTION_SQL = f"""WITH {_USED},
c AS (SELECT Coupon_id, strftime(use_date, '%Y-%m') AS month,
             count(*) FILTER (WHERE d <= 10) AS n_early,
             count(*) FILTER (WHERE d > 10 AND d <= 20) AS n_mid,
             count(*) FILTER (WHERE d > 20) AS n_late, count(*) AS used
      FROM used GROUP BY 1, 2)
SELECT Coupon_id, month, used, {q.share6('n_early', 'used')} AS p_early,
       {q.share6('n_mid', 'used')} AS p_mid, {q.share6('n_late', 'used')} AS p_late
FROM c"""
