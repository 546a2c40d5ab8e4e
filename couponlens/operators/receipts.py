"""Offline coupon receipts: labels, redemption rates and activity profiles.

A receipt is an offline record with a coupon whose receipt date parses. Its
label is 1.0 when the coupon was used 0 to 15 days after receipt, both ends
included. Every aggregate here is a single grouped pass with conditional
counts; the group keys are low-cardinality (months, weekdays, lags, discount
kinds) or grow with the data (merchants, coupons, users) and are then spread
over the shuffle by hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlens.functions import duck_sql as q
from couponlens.functions.rules import (
    compact_date,
    decimal_number,
    discount_terms,
    distance_value,
    lag_days,
    used_within,
)
from couponlens.operators.ranking import top_k_per_group

HORIZON_DAYS = 15


def with_dates(scanned: DataFrame) -> DataFrame:
    """Add ``recv_date`` and ``use_date``: the receipt and use texts parsed by the date rule."""
    cols = {"recv_date": compact_date("Date_received")}
    if "Date" in scanned.columns:
        cols["use_date"] = compact_date("Date")
    return scanned.withColumns(cols)


def receipts(scanned: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Coupon receipts with ``recv_date, use_date, lag_days, label``."""
    dated = with_dates(scanned).where(F.col("Coupon_id").isNotNull() & F.col("recv_date").isNotNull())
    lag = lag_days("recv_date", "use_date")
    return dated.withColumns({"lag_days": lag, "label": used_within(lag, horizon_days)})


def _used(label: str = "label") -> F.Column:
    return F.count_if(F.col(label) == F.lit(1.0))


def _rate(num: str, den: str) -> F.Column:
    return (F.col(num).cast("double") / F.col(den).cast("double")).alias("rate")


def redemption_labels(scanned: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Label per distinct (receipt text, use text) pair of coupon rows, with the number of rows.

    Rows are counted per pair first, so lag and label are computed once per
    pair rather than once per row.
    """
    pairs = (
        scanned.where(F.col("Coupon_id").isNotNull())
        .groupBy("Date_received", "Date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    lag = lag_days(compact_date("Date_received"), compact_date("Date"))
    return pairs.select(
        "Date_received",
        "Date",
        lag.alias("lag_days"),
        used_within(lag, horizon_days).alias("label"),
        "rows",
    )


def monthly_receipt_outcomes(receipt_rows: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Per receipt month: used within the horizon, used later, never used, other."""
    lag = F.col("lag_days")
    return (
        receipt_rows.groupBy(F.date_format("recv_date", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            _used().alias("used_15d"),
            F.count_if(lag > horizon_days).alias("used_later"),
            F.count_if(F.col("Date").isNull()).alias("unused"),
        )
        .withColumn("other", F.col("receipts") - F.col("used_15d") - F.col("used_later") - F.col("unused"))
    )


def merchant_redemption_rates(receipt_rows: DataFrame) -> DataFrame:
    """Per merchant text: receipts, uses within 15 days and their ratio."""
    return (
        receipt_rows.groupBy("Merchant_id")
        .agg(F.count(F.lit(1)).alias("receipts"), _used().alias("used_15d"))
        .withColumn("rate", _rate("used_15d", "receipts"))
    )


def coupon_redemption_rates(receipt_rows: DataFrame) -> DataFrame:
    """Per coupon: receipts, uses, rate, first and last receipt day and distinct merchants."""
    return (
        receipt_rows.groupBy("Coupon_id")
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            _used().alias("used_15d"),
            F.min("recv_date").alias("first_receipt"),
            F.max("recv_date").alias("last_receipt"),
            F.count_distinct("Merchant_id").alias("merchants"),
        )
        .select(
            "Coupon_id", "receipts", "used_15d", _rate("used_15d", "receipts"),
            "first_receipt", "last_receipt", "merchants",
        )
    )


def user_redemption_profile(scanned: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Per user: receipts, uses within 15 days, plain purchases and distinct merchants."""
    dated = with_dates(scanned)
    receipt = F.col("Coupon_id").isNotNull() & F.col("recv_date").isNotNull()
    lag = lag_days("recv_date", "use_date")
    return dated.groupBy("User_id").agg(
        F.count_if(receipt).alias("receipts"),
        F.count_if(receipt & lag.between(0, horizon_days)).alias("used_15d"),
        F.count_if(F.col("Coupon_id").isNull() & F.col("use_date").isNotNull()).alias("purchases"),
        F.count_distinct("Merchant_id").alias("merchants"),
    )


def discount_kind(discount: str = "Discount_rate") -> F.Column:
    c = F.col(discount)
    return (
        F.when(F.coalesce(F.instr(c, ":") > 0, F.lit(False)), F.lit("threshold"))
        .when(decimal_number(c).isNotNull(), F.lit("rate"))
        .when(c == F.lit("fixed"), F.lit("fixed"))
        .otherwise(F.lit("other"))
    )


def discount_redemption(receipt_rows: DataFrame) -> DataFrame:
    """Redemption by discount kind and by fraction of the price paid (2 decimals)."""
    paid = F.round(discount_terms("Discount_rate")["discount_rate_f"], 2)
    return (
        receipt_rows.groupBy(discount_kind().alias("kind"), paid.alias("paid"))
        .agg(F.count(F.lit(1)).alias("receipts"), _used().alias("used_15d"))
        .withColumn("rate", _rate("used_15d", "receipts"))
    )


def distance_redemption(receipt_rows: DataFrame) -> DataFrame:
    return (
        receipt_rows.groupBy(distance_value("Distance").alias("distance_f"))
        .agg(F.count(F.lit(1)).alias("receipts"), _used().alias("used_15d"))
        .withColumn("rate", _rate("used_15d", "receipts"))
    )


def receipt_weekday_redemption(receipt_rows: DataFrame) -> DataFrame:
    return (
        receipt_rows.groupBy(
            F.dayofweek("recv_date").alias("recv_dow"), F.dayofmonth("recv_date").alias("recv_day")
        )
        .agg(F.count(F.lit(1)).alias("receipts"), _used().alias("used_15d"))
        .withColumn("rate", _rate("used_15d", "receipts"))
    )


def redemption_lag_histogram(receipt_rows: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Records per lag in days between receipt and use (both dates parsing)."""
    return (
        receipt_rows.where(F.col("use_date").isNotNull())
        .groupBy("lag_days")
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("within_15d", F.col("lag_days").between(0, horizon_days))
    )


def daily_offline_activity(scanned: DataFrame) -> DataFrame:
    """Per calendar day: coupon receipts, coupon redemptions and plain purchases.

    Each record contributes up to two events (its receipt day and its use
    day); ``inline`` emits both from one scan instead of scanning twice.
    """
    dated = with_dates(scanned)
    has_coupon = F.col("Coupon_id").isNotNull()
    events = dated.select(
        F.inline(
            F.array(
                F.struct(
                    F.when(has_coupon, F.col("recv_date")).alias("day"),
                    F.lit(1).alias("r"), F.lit(0).alias("u"), F.lit(0).alias("p"),
                ),
                F.struct(
                    F.col("use_date").alias("day"),
                    F.lit(0).alias("r"),
                    F.when(has_coupon, 1).otherwise(0).alias("u"),
                    F.when(has_coupon, 0).otherwise(1).alias("p"),
                ),
            )
        )
    ).where(F.col("day").isNotNull())
    return events.groupBy("day").agg(
        F.sum("r").cast("bigint").alias("receipts"),
        F.sum("u").cast("bigint").alias("redemptions"),
        F.sum("p").cast("bigint").alias("purchases"),
    )


def merchant_top_coupons(receipt_rows: DataFrame, k: int = 3) -> DataFrame:
    """Per merchant, its ``k`` coupons with the most receipts, ties by coupon text."""
    per_pair = (
        receipt_rows.where(F.col("Merchant_id").isNotNull())
        .groupBy("Merchant_id", "Coupon_id")
        .agg(F.count(F.lit(1)).alias("receipts"), _used().alias("used_15d"))
    )
    ranked = top_k_per_group(per_pair, ["Merchant_id"], [F.desc("receipts"), F.asc("Coupon_id")], k)
    return ranked.select("Merchant_id", "rank", "Coupon_id", "receipts", "used_15d")


REDEMPTION_LABELS_SQL = f"""WITH {q.OFFLINE_DATED_CTE}
SELECT Date_received, Date,
       datediff('day', {q.compact_date('Date_received')}, {q.compact_date('Date')})::INTEGER AS lag_days,
       {q.label(q.compact_date('Date_received'), q.compact_date('Date'))} AS label,
       count(*) AS rows
FROM offline_clean WHERE Coupon_id IS NOT NULL GROUP BY Date_received, Date"""

MONTHLY_RECEIPT_OUTCOMES_SQL = f"""WITH {q.RECEIPTS_CTE}
SELECT strftime(recv_date, '%Y-%m') AS month, count(*) AS receipts,
       count(*) FILTER (WHERE label = 1.0) AS used_15d,
       count(*) FILTER (WHERE lag_days > 15) AS used_later,
       count(*) FILTER (WHERE Date IS NULL) AS unused,
       count(*) - count(*) FILTER (WHERE label = 1.0) - count(*) FILTER (WHERE lag_days > 15)
                - count(*) FILTER (WHERE Date IS NULL) AS other
FROM receipts GROUP BY 1"""

MERCHANT_REDEMPTION_RATES_SQL = f"""WITH {q.RECEIPTS_CTE}
SELECT Merchant_id, count(*) AS receipts, count(*) FILTER (WHERE label = 1.0) AS used_15d,
       (count(*) FILTER (WHERE label = 1.0)) / count(*) AS rate
FROM receipts GROUP BY Merchant_id"""

COUPON_REDEMPTION_RATES_SQL = f"""WITH {q.RECEIPTS_CTE}
SELECT Coupon_id, count(*) AS receipts, count(*) FILTER (WHERE label = 1.0) AS used_15d,
       (count(*) FILTER (WHERE label = 1.0)) / count(*) AS rate,
       min(recv_date) AS first_receipt, max(recv_date) AS last_receipt,
       count(DISTINCT Merchant_id) AS merchants
FROM receipts GROUP BY Coupon_id"""

USER_REDEMPTION_PROFILE_SQL = f"""WITH {q.OFFLINE_DATED_CTE}
SELECT User_id,
       count(*) FILTER (WHERE Coupon_id IS NOT NULL AND recv_date IS NOT NULL) AS receipts,
       count(*) FILTER (WHERE Coupon_id IS NOT NULL AND recv_date IS NOT NULL
                        AND datediff('day', recv_date, use_date) BETWEEN 0 AND 15) AS used_15d,
       count(*) FILTER (WHERE Coupon_id IS NULL AND use_date IS NOT NULL) AS purchases,
       count(DISTINCT Merchant_id) AS merchants
FROM offline_dated GROUP BY User_id"""

_DT = q.discount_terms("Discount_rate")

DISCOUNT_REDEMPTION_SQL = f"""WITH {q.RECEIPTS_CTE},
k AS (SELECT *,
        CASE WHEN coalesce(strpos(Discount_rate, ':') > 0, false) THEN 'threshold'
             WHEN {q.decimal_number('Discount_rate')} IS NOT NULL THEN 'rate'
             WHEN Discount_rate = 'fixed' THEN 'fixed' ELSE 'other' END AS kind,
        {_DT['discount_rate_f']} AS f
      FROM receipts)
SELECT kind, round(f::DECIMAL(38, 12), 2)::DOUBLE AS paid, count(*) AS receipts,
       count(*) FILTER (WHERE label = 1.0) AS used_15d,
       (count(*) FILTER (WHERE label = 1.0)) / count(*) AS rate
FROM k GROUP BY 1, 2"""

DISTANCE_REDEMPTION_SQL = f"""WITH {q.RECEIPTS_CTE}
SELECT {q.distance_value('Distance')} AS distance_f, count(*) AS receipts,
       count(*) FILTER (WHERE label = 1.0) AS used_15d,
       (count(*) FILTER (WHERE label = 1.0)) / count(*) AS rate
FROM receipts GROUP BY 1"""

RECEIPT_WEEKDAY_REDEMPTION_SQL = f"""WITH {q.RECEIPTS_CTE}
SELECT (dayofweek(recv_date) + 1)::INTEGER AS recv_dow, dayofmonth(recv_date)::INTEGER AS recv_day,
       count(*) AS receipts, count(*) FILTER (WHERE label = 1.0) AS used_15d,
       (count(*) FILTER (WHERE label = 1.0)) / count(*) AS rate
FROM receipts GROUP BY 1, 2"""

REDEMPTION_LAG_HISTOGRAM_SQL = f"""WITH {q.RECEIPTS_CTE}
SELECT lag_days::INTEGER AS lag_days, count(*) AS records, lag_days BETWEEN 0 AND 15 AS within_15d
FROM receipts WHERE use_date IS NOT NULL GROUP BY lag_days"""

DAILY_OFFLINE_ACTIVITY_SQL = f"""WITH {q.OFFLINE_DATED_CTE},
e AS (SELECT recv_date AS day, 1 AS r, 0 AS u, 0 AS p FROM offline_dated
      WHERE Coupon_id IS NOT NULL AND recv_date IS NOT NULL
      UNION ALL
      SELECT use_date, 0, CASE WHEN Coupon_id IS NOT NULL THEN 1 ELSE 0 END,
             CASE WHEN Coupon_id IS NULL THEN 1 ELSE 0 END
      FROM offline_dated WHERE use_date IS NOT NULL)
SELECT day, sum(r)::BIGINT AS receipts, sum(u)::BIGINT AS redemptions, sum(p)::BIGINT AS purchases
FROM e GROUP BY day"""

MERCHANT_TOP_COUPONS_SQL = f"""WITH {q.RECEIPTS_CTE},
p AS (SELECT Merchant_id, Coupon_id, count(*) AS receipts, count(*) FILTER (WHERE label = 1.0) AS used_15d
      FROM receipts WHERE Merchant_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY Merchant_id ORDER BY receipts DESC, Coupon_id) AS rank FROM p)
SELECT Merchant_id, rank::INTEGER AS rank, Coupon_id, receipts, used_15d FROM r WHERE rank <= 3"""
