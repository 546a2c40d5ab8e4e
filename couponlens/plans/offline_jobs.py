"""Jobs over the offline record log and the receipts to score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlens.functions.rules import compact_date, discount_terms, distance_value, missing_to_null
from couponlens.functions.text import python_float_text
from couponlens.operators import (
    channels,
    customers,
    drift,
    features,
    history,
    offline_quality,
    receipts,
    sketches,
    store_coupons,
    stores,
    timing,
)
from couponlens.plans.inputs import offline, offline_raw, online_scan, scoring, scoring_raw
from couponlens.plans.online_jobs import merchant_consumption_counts
from couponlens.sources import sinks
from couponlens.sources.workspace import new_output_dir


def offline_null_token_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offline log with NULL, empty text and ``null`` made missing; every row kept."""
    return offline(spark, data_dir)


def scoring_null_token_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The receipts to score with the same missing rule."""
    return scoring(spark, data_dir)


def coupon_time_distribution(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per coupon, shares of redemptions early, mid and late in the month; writes a text report."""
    out = out_dir or new_output_dir(spark, "coupon_time_distribution")
    dist = timing.time_distribution(offline(spark, data_dir))
    sinks.write_parquet(dist, f"{out}/distribution")
    saved = spark.read.parquet(f"{out}/distribution").orderBy("Coupon_id")
    sinks.write_text_report(saved.select(time_report_line().alias("value")), f"{out}/coupon_time_report")
    return saved


def time_report_line() -> F.Column:
    return sinks.report_line("Coupon_id", python_float_text("p_early"), python_float_text("p_mid"), python_float_text("p_late"))


def coupon_time_distribution_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coupon, redemptions early, mid and late in the month and in total."""
    return timing.time_distribution_counts(offline(spark, data_dir))


def monthly_coupon_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three shares per coupon, kept apart per month of use."""
    return timing.monthly_time_distribution(offline(spark, data_dir))


def _both_logs(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return offline_raw(spark, data_dir).select(column).unionByName(scoring_raw(spark, data_dir).select(column))


def receipt_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct receipt texts of both logs with parsed day, day of month and weekday."""
    texts = _both_logs(spark, data_dir, "Date_received").select(missing_to_null("Date_received").alias("Date_received"))
    return features.receipt_calendar(texts.where(F.col("Date_received").isNotNull()).distinct())


def discount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct discount texts of both logs, decoded."""
    texts = _both_logs(spark, data_dir, "Discount_rate").select(missing_to_null("Discount_rate").alias("Discount_rate"))
    return features.discount_table(texts.where(F.col("Discount_rate").isNotNull()).distinct())


def distance_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct distance values of both logs, as stored, with their numeric value."""
    return features.distance_table(_both_logs(spark, data_dir, "Distance").distinct())


def redemption_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15-day label per distinct pair of receipt and use texts."""
    return receipts.redemption_labels(offline(spark, data_dir))


def _receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return receipts.receipts(offline(spark, data_dir))


def monthly_receipt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receipt month: used within 15 days, used later, never used, other."""
    return receipts.monthly_receipt_outcomes(_receipts(spark, data_dir))


def merchant_redemption_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: receipts, uses within 15 days and rate."""
    return receipts.merchant_redemption_rates(_receipts(spark, data_dir))


def coupon_redemption_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coupon: receipts, uses, rate, receipt span and distinct stores."""
    return receipts.coupon_redemption_rates(_receipts(spark, data_dir))


def user_redemption_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: receipts, uses, plain purchases and distinct stores."""
    return receipts.user_redemption_profile(offline(spark, data_dir))


def discount_redemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redemption by discount kind and fraction of the price paid."""
    return receipts.discount_redemption(_receipts(spark, data_dir))


def distance_redemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redemption by distance class."""
    return receipts.distance_redemption(_receipts(spark, data_dir))


def receipt_weekday_redemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redemption by weekday and day of month of the receipt."""
    return receipts.receipt_weekday_redemption(_receipts(spark, data_dir))


def redemption_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per number of days from receipt to use."""
    return receipts.redemption_lag_histogram(_receipts(spark, data_dir))


def daily_offline_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily receipts, redemptions and plain purchases."""
    return receipts.daily_offline_activity(offline(spark, data_dir))


def merchant_top_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, its three coupons with the most receipts."""
    return receipts.merchant_top_coupons(_receipts(spark, data_dir))


def offline_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: rows, missing, invalid and distinct values."""
    raw = offline_raw(spark, data_dir)
    return offline_quality.quality_profile(raw, offline(spark, data_dir))


def offline_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate records folded into one, with their number of copies."""
    return offline_quality.distinct_records(offline(spark, data_dir))


def approx_distinct_users_per_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per store text."""
    return sketches.approx_distinct_per_group(offline(spark, data_dir), "Merchant_id", "User_id", name="est_users")


def approx_redemption_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: dated receipts and approximate median and 90th percentile lag."""
    return sketches.approx_lag_quantiles(_receipts(spark, data_dir))


def approx_total_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users online, offline and in either channel."""
    online_users = online_scan(spark, data_dir, extra=True).select(F.col("user").alias("User_id"))
    offline_users = offline(spark, data_dir).select("User_id")
    return sketches.total_users(online_users, offline_users)


def merchant_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online consumption counts and offline receipts side by side per integer merchant."""
    return channels.merchant_channel_summary(merchant_consumption_counts(spark, data_dir), _receipts(spark, data_dir))


def cross_channel_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers active in both channels with their activity in each."""
    return channels.cross_channel_users(online_scan(spark, data_dir, extra=True), offline(spark, data_dir))


def redemption_training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coupon receipts before July 2016 with features and the 15-day label."""
    return features.training_samples(offline(spark, data_dir))


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features of the July receipts, no label and no date filter."""
    return features.scoring_features(scoring(spark, data_dir))


def scoring_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many July receipts carry a user, merchant or coupon never seen among the training samples."""
    return features.cold_start(
        features.training_samples(offline(spark, data_dir)), features.scoring_features(scoring(spark, data_dir))
    )


def redemption_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coupon receipt of both logs, the earlier receipts and uses of its customer, store and coupon."""
    past = offline(spark, data_dir)
    kept = ["User_id", "Merchant_id", "Coupon_id", "Date_received"]
    training = features.training_samples(past).select(F.lit("offline").alias("log"), *kept)
    to_score = features.scoring_features(scoring(spark, data_dir)).select(F.lit("scoring").alias("log"), *kept)
    return history.add_history(training.unionByName(to_score), past)


def scoring_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric feature, how the July receipts differ from the training samples."""
    return drift.feature_drift(
        features.training_samples(offline(spark, data_dir)), features.scoring_features(scoring(spark, data_dir))
    )


def store_retention_by_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether customers won with a coupon come back in later months as often as the others."""
    return stores.retention_by_first_purchase(stores.purchases(offline(spark, data_dir)))


def store_shared_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each store, the three stores whose customers overlap most with its own."""
    return stores.closest_stores(stores.purchases(offline(spark, data_dir)))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every offline customer scored by how recently and how often they buy, to choose whom to send coupons."""
    return customers.customer_segments(offline(spark, data_dir))


def online_activity_before_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether customers who were online shortly before a receipt use the coupon more often."""
    actions = customers.online_action_days(online_scan(spark, data_dir, extra=True))
    return customers.redemption_by_days_since_online(receipts.receipts(offline(spark, data_dir)), actions)


def unused_coupon_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, how often customers who left a coupon unused bought there without one, after and before."""
    return store_coupons.unused_coupon_visits(offline(spark, data_dir))


def offline_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed offline table divided by receipt month; rows with a present but unparseable date quarantined.

    One pass over the log writes a table divided by ``outcome`` (``typed`` or
    ``quarantine``) and, within it, by ``recv_month``; quarantined rows name
    the failing column(s). Typed plus quarantined rows equal the input rows.
    """
    out = out_dir or new_output_dir(spark, "offline_log_ingest")
    scanned = offline(spark, data_dir)
    recv = compact_date("Date_received")
    use = compact_date("Date")
    bad_recv = F.col("Date_received").isNotNull() & recv.isNull()
    bad_use = F.col("Date").isNotNull() & use.isNull()
    failing = F.when(
        bad_recv | bad_use,
        F.concat_ws(",", F.when(bad_recv, F.lit("Date_received")), F.when(bad_use, F.lit("Date"))),
    )
    rows = scanned.select(
        *scanned.columns,
        recv.alias("recv_date"),
        use.alias("use_date"),
        distance_value("Distance").alias("distance_f"),
        discount_terms("Discount_rate")["discount_rate_f"].alias("discount_rate_f"),
        failing.alias("failing_column"),
        F.when(failing.isNull(), F.lit("typed")).otherwise(F.lit("quarantine")).alias("outcome"),
        F.date_format(recv, "yyyy-MM").alias("recv_month"),
    )
    # One task writes a small month, several a large one, instead of every task a file for every month.
    rows = rows.hint("rebalance", F.col("outcome"), F.col("recv_month"))
    sinks.write_parquet(rows, f"{out}/offline_ingest", partition_by=["outcome", "recv_month"])
    typed_schema = rows.schema
    return read_offline_typed(spark, out, typed_schema)


TYPED_OFFLINE_EXTRA = ["recv_date", "use_date", "distance_f", "discount_rate_f", "recv_month"]


def read_offline_typed(spark: SparkSession, out_dir: str, schema=None) -> DataFrame:
    """The typed rows; with the written schema given, ``recv_month`` stays text rather than an inferred date."""
    reader = spark.read.schema(schema) if schema is not None else spark.read.option("basePath", f"{out_dir}/offline_ingest")
    rows = reader.parquet(f"{out_dir}/offline_ingest")
    from couponlens.sources.tables import OFFLINE_COLUMNS

    return rows.where(F.col("outcome") == "typed").select(*OFFLINE_COLUMNS, *TYPED_OFFLINE_EXTRA)


def read_offline_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    from couponlens.sources.tables import OFFLINE_COLUMNS

    rows = spark.read.parquet(f"{out_dir}/offline_ingest")
    return rows.where(F.col("outcome") == "quarantine").select(*OFFLINE_COLUMNS, "failing_column")


def _ingest_sql() -> str:
    from couponlens.functions import duck_sql as q

    terms = q.discount_terms("Discount_rate")
    return f"""WITH {q.OFFLINE_DATED_CTE}
SELECT User_id, Merchant_id, Coupon_id, Discount_rate, Distance, Date_received, Date, recv_date, use_date,
       {q.distance_value('Distance')} AS distance_f, {terms['discount_rate_f']} AS discount_rate_f,
       strftime(recv_date, '%Y-%m') AS recv_month
FROM offline_dated
WHERE NOT (Date_received IS NOT NULL AND recv_date IS NULL) AND NOT (Date IS NOT NULL AND use_date IS NULL)"""


# Typed offline rows as DuckDB SQL: the rows the ingest job keeps.
OFFLINE_LOG_INGEST_SQL = _ingest_sql()
