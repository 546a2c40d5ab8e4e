"""Model features: the same rules for training samples and receipts to score.

Training samples are offline coupon receipts dated before the cutoff; the
receipts to score go through the same feature step with no date filter and
no label. Every feature is a column expression in one projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlens.functions import duck_sql as q
from couponlens.functions.rules import compact_date, discount_terms, distance_value, lag_days, used_within

TRAINING_CUTOFF = dt.date(2016, 7, 1)
HORIZON_DAYS = 15
ID_COLUMNS = ["User_id", "Merchant_id", "Coupon_id"]
# The seven numeric model inputs, in the order they follow the hashed ids in the feature vector.
NUMERIC_FEATURES = [
    "discount_rate_f",
    "is_manjian",
    "manjian_threshold",
    "manjian_reduction",
    "distance_f",
    "recv_day",
    "recv_dow",
]
SAMPLE_COLUMNS = [
    "User_id", "Merchant_id", "Coupon_id", "Date_received",
    "distance_f", "is_manjian", "manjian_threshold", "manjian_reduction", "discount_rate_f",
    "recv_day", "recv_dow",
]


def calendar_features(received: str = "Date_received") -> dict[str, F.Column]:
    d = compact_date(received)
    return {
        "recv_date": d,
        "recv_day": F.dayofmonth(d).cast("double"),
        "recv_dow": F.dayofweek(d).cast("double"),
    }


def add_features(df: DataFrame, fill_missing_dates: bool = False) -> DataFrame:
    """Add the numeric features; the label too when the rows carry a ``Date``.

    A NULL threshold or reduction becomes 0.0. With ``fill_missing_dates`` an
    unparseable receipt date gives day and weekday 0.0, so no feature is NULL.
    """
    terms = discount_terms("Discount_rate")
    cal = calendar_features()
    cols = {
        "recv_date": cal["recv_date"],
        "distance_f": distance_value("Distance"),
        "is_manjian": terms["is_manjian"],
        "manjian_threshold": F.coalesce(terms["manjian_threshold"], F.lit(0.0)),
        "manjian_reduction": F.coalesce(terms["manjian_reduction"], F.lit(0.0)),
        "discount_rate_f": terms["discount_rate_f"],
        "recv_day": cal["recv_day"],
        "recv_dow": cal["recv_dow"],
    }
    if fill_missing_dates:
        cols["recv_day"] = F.coalesce(cal["recv_day"], F.lit(0.0))
        cols["recv_dow"] = F.coalesce(cal["recv_dow"], F.lit(0.0))
    out = df.withColumns(cols)
    if "Date" in df.columns:
        out = out.withColumn("label", used_within(lag_days(F.col("recv_date"), compact_date("Date")), HORIZON_DAYS))
    return out


def training_samples(scanned: DataFrame, cutoff: dt.date = TRAINING_CUTOFF) -> DataFrame:
    """Coupon receipts dated before ``cutoff`` with features and the 15-day label, duplicates kept."""
    dated = scanned.where(F.col("Coupon_id").isNotNull()).withColumn("recv_date", compact_date("Date_received"))
    kept = dated.where(F.col("recv_date") < F.lit(cutoff))
    return add_features(kept).select(*SAMPLE_COLUMNS, "label")


def scoring_features(scanned: DataFrame) -> DataFrame:
    """Receipts to score (coupon and receipt date present) with features; no label, no date filter."""
    kept = scanned.where(F.col("Coupon_id").isNotNull() & F.col("Date_received").isNotNull())
    return add_features(kept.drop("Date") if "Date" in kept.columns else kept, fill_missing_dates=True).select(
        *SAMPLE_COLUMNS
    )


def receipt_calendar(received_texts: DataFrame) -> DataFrame:
    """Distinct receipt texts with their parsed day, day of month and weekday."""
    cal = calendar_features()
    return received_texts.select(
        "Date_received", cal["recv_date"].alias("recv_date"), cal["recv_day"].alias("recv_day"),
        cal["recv_dow"].alias("recv_dow"),
    )


def discount_table(discount_texts: DataFrame) -> DataFrame:
    """Distinct discount texts with their four decoded terms (NULL parts kept)."""
    terms = discount_terms("Discount_rate")
    return discount_texts.select("Discount_rate", *[v.alias(k) for k, v in terms.items()])


def distance_table(distance_values: DataFrame) -> DataFrame:
    return distance_values.select("Distance", distance_value("Distance").alias("distance_f"))


_TERMS_SQL = q.discount_terms("Discount_rate")

_SAMPLE_SELECT = f"""User_id, Merchant_id, Coupon_id, Date_received,
       {q.distance_value('Distance')} AS distance_f,
       {_TERMS_SQL['is_manjian']} AS is_manjian,
       coalesce({_TERMS_SQL['manjian_threshold']}, 0.0) AS manjian_threshold,
       coalesce({_TERMS_SQL['manjian_reduction']}, 0.0) AS manjian_reduction,
       {_TERMS_SQL['discount_rate_f']} AS discount_rate_f"""

REDEMPTION_TRAINING_SAMPLES_SQL = f"""WITH {q.OFFLINE_DATED_CTE}
SELECT {_SAMPLE_SELECT},
       dayofmonth(recv_date)::DOUBLE AS recv_day, (dayofweek(recv_date) + 1)::DOUBLE AS recv_dow,
       {q.label('recv_date', 'use_date')} AS label
FROM offline_dated WHERE Coupon_id IS NOT NULL AND recv_date < DATE '2016-07-01'"""

SCORING_FEATURES_SQL = f"""WITH s AS (
  SELECT {q.missing('User_id')} AS User_id, {q.missing('Merchant_id')} AS Merchant_id,
         {q.missing('Coupon_id')} AS Coupon_id, {q.missing('Discount_rate')} AS Discount_rate,
         {q.missing('Distance')} AS Distance, {q.missing('Date_received')} AS Date_received
  FROM scoring_records)
SELECT {_SAMPLE_SELECT},
       coalesce(dayofmonth({q.compact_date('Date_received')})::DOUBLE, 0.0) AS recv_day,
       coalesce((dayofweek({q.compact_date('Date_received')}) + 1)::DOUBLE, 0.0) AS recv_dow
FROM s WHERE Coupon_id IS NOT NULL AND Date_received IS NOT NULL"""


RECEIPT_CALENDAR_FEATURES_SQL = f"""WITH t AS (
  SELECT DISTINCT Date_received FROM (
    SELECT Date_received FROM offline_records UNION ALL SELECT Date_received FROM scoring_records)
  WHERE Date_received IS NOT NULL AND Date_received <> '' AND Date_received <> 'null')
SELECT Date_received, {q.compact_date('Date_received')} AS recv_date,
       dayofmonth({q.compact_date('Date_received')})::DOUBLE AS recv_day,
       (dayofweek({q.compact_date('Date_received')}) + 1)::DOUBLE AS recv_dow
FROM t"""

DISCOUNT_FEATURES_SQL = f"""WITH t AS (
  SELECT DISTINCT Discount_rate FROM (
    SELECT Discount_rate FROM offline_records UNION ALL SELECT Discount_rate FROM scoring_records)
  WHERE Discount_rate IS NOT NULL AND Discount_rate <> '' AND Discount_rate <> 'null')
SELECT Discount_rate, {_TERMS_SQL['is_manjian']} AS is_manjian,
       {_TERMS_SQL['manjian_threshold']} AS manjian_threshold,
       {_TERMS_SQL['manjian_reduction']} AS manjian_reduction,
       {_TERMS_SQL['discount_rate_f']} AS discount_rate_f
FROM t"""

DISTANCE_FEATURE_SQL = f"""WITH t AS (
  SELECT DISTINCT Distance FROM (
    SELECT Distance FROM offline_records UNION ALL SELECT Distance FROM scoring_records))
SELECT Distance, {q.distance_value('Distance')} AS distance_f FROM t"""


def _ids_long(df: DataFrame) -> DataFrame:
    """One row per (id column, id value) of each input row, NULL ids kept."""
    return df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("id_column"), F.col(c).alias("id")) for c in ID_COLUMNS]))
    )


def cold_start(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Per id column: receipts to score, those whose id occurs in training, and the share that is new.

    Ids never seen in training hash to slots the model gave no weight, so a
    high share of new coupons means predictions rest on the numeric features
    alone. Both sides are unpivoted to (id column, id) and reduced to one row
    per id before a single join, so a hot id costs one row in the shuffle.
    """
    known = _ids_long(training).where(F.col("id").isNotNull()).distinct().withColumn("_seen", F.lit(True))
    wanted = _ids_long(scoring).groupBy("id_column", "id").agg(F.count(F.lit(1)).alias("_n"))
    joined = wanted.join(known, ["id_column", "id"], "left")
    counts = joined.groupBy("id_column").agg(
        F.sum("_n").alias("receipts"),
        F.coalesce(F.sum(F.when(F.col("_seen"), F.col("_n"))), F.lit(0)).alias("seen_in_training"),
    )
    return counts.select(
        "id_column",
        F.col("receipts").cast("bigint").alias("receipts"),
        F.col("seen_in_training").cast("bigint").alias("seen_in_training"),
        (F.col("receipts") - F.col("seen_in_training")).cast("bigint").alias("new"),
        F.when(F.col("receipts") > 0, (F.col("receipts") - F.col("seen_in_training")) / F.col("receipts")).alias("share_new"),
    )


SCORING_COLD_START_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS id_column, count(*) AS receipts, count(t.{c}) AS seen_in_training,
       count(*) - count(t.{c}) AS new, (count(*) - count(t.{c})) / count(*) AS share_new
FROM ({SCORING_FEATURES_SQL}) s
LEFT JOIN (SELECT DISTINCT {c} FROM ({REDEMPTION_TRAINING_SAMPLES_SQL}) x WHERE {c} IS NOT NULL) t ON s.{c} = t.{c}"""
    for c in ID_COLUMNS
)
