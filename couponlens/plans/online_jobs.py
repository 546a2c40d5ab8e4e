"""Jobs over the online log: scans, coupon usage, merchant consumption and ingest checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlens.functions.text import six_decimals
from couponlens.operators import consumption as cons
from couponlens.operators import online_quality as oq
from couponlens.operators import sketches, usage
from couponlens.plans.inputs import online_lines, online_scan, online_scan_with_merchant
from couponlens.sources import sinks
from couponlens.sources.workspace import new_output_dir

CONSUMPTION_TABLE = "couponlens.online_consumption_table"
CONSUMPTION_COLUMNS = ["Merchant_id", "Negative", "Normal", "Positive"]


def online_positional_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw online lines parsed by field position into merchant, coupon and use date."""
    return online_scan(spark, data_dir)


def online_scan_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the online jobs skip, counted by reason: header, short, bad_merchant."""
    return oq.scan_rejects(online_lines(spark, data_dir))


def consumption_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scanned line classified negative, normal, positive or none."""
    return cons.consumption_classes(online_scan(spark, data_dir))


def invalid_merchant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant texts that are not valid integer ids, with their line counts."""
    return oq.invalid_merchant_values(online_scan(spark, data_dir))


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so later outputs reuse it instead of recomputing."""
    sinks.write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def coupon_usage_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Redemptions per coupon, most used first; writes the full list and the top ten as text reports."""
    out = out_dir or new_output_dir(spark, "coupon_usage_counts")
    counts = _materialize(usage.count_uses(online_scan(spark, data_dir)), f"{out}/counts")
    ordered = counts.orderBy(*usage.usage_order())
    line = sinks.report_line("coupon", F.col("uses").cast("string")).alias("value")
    sinks.write_text_report(ordered.select(line), f"{out}/coupon_usage_report")
    sinks.write_text_report(usage.coupon_usage_top(counts).select(line), f"{out}/coupon_usage_top10_report")
    return ordered


def coupon_usage_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most redeemed online coupons."""
    return usage.coupon_usage_top(usage.count_uses(online_scan(spark, data_dir)), 10)


def coupon_usage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online redemptions per coupon and month of use."""
    return usage.coupon_usage_by_month(online_scan(spark, data_dir))


def coupon_usage_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all online redemptions held by the top coupon and by the top ten."""
    return usage.coupon_usage_concentration(usage.count_uses(online_scan(spark, data_dir)))


def merchant_top_used_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid online merchant, its three most redeemed coupons."""
    return usage.merchant_top_used_coupons(online_scan_with_merchant(spark, data_dir))


def merchant_consumption_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative, normal and positive line counts per valid merchant (no outputs written)."""
    return cons.merchant_consumption(online_scan_with_merchant(spark, data_dir))


def save_consumption_table(
    spark: SparkSession, data_dir: str, table: str = CONSUMPTION_TABLE, parquet_copy: str | None = None
) -> DataFrame:
    """Compute the merchant counts and save them as a managed table (and optionally a Parquet copy)."""
    sinks.save_table(cons.count_consumption(online_scan_with_merchant(spark, data_dir)), table)
    saved = spark.table(table)
    if parquet_copy:
        sinks.write_parquet(saved, parquet_copy)
    return saved


def merchant_consumption(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-merchant consumption counts: saved as a table, exported as CSV, head ten as a report."""
    out = out_dir or new_output_dir(spark, "merchant_consumption")
    copy = f"{out}/merchant_consumption.parquet"
    save_consumption_table(spark, data_dir, CONSUMPTION_TABLE, parquet_copy=copy)
    # The result reads the copy of this run: a later run replaces the table.
    saved = spark.read.parquet(copy)
    ordered = saved.orderBy("Merchant_id")
    sinks.write_csv(ordered, f"{out}/online_consumption_csv")
    head_line = sinks.report_line(*[F.col(c).cast("string") for c in CONSUMPTION_COLUMNS]).alias("value")
    sinks.write_text_report(cons.merchant_head(saved).select(head_line), f"{out}/online_consumption_head10_report")
    return ordered


def merchant_consumption_head10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten merchants with the lowest ids and their consumption counts."""
    return cons.merchant_head(merchant_consumption_counts(spark, data_dir), 10)


def merchant_positive_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merchant ranked by its share of positive lines."""
    return cons.positive_ratio_ranking(merchant_consumption_counts(spark, data_dir))


def merchant_positive_ratio_top10(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, table: str = CONSUMPTION_TABLE, refresh: bool = True
) -> DataFrame:
    """Top ten merchants by positive share, read from the saved merchant table; writes a text report.

    The table is saved anew first, unless ``refresh`` is false: then it must be there.
    """
    out = out_dir or new_output_dir(spark, "merchant_positive_ratio_top10")
    copy = f"{out}/merchant_consumption.parquet" if refresh else None
    if refresh:
        save_consumption_table(spark, data_dir, table, parquet_copy=copy)
    top = cons.positive_ratio_top(cons.conform_consumption(sinks.table_or_parquet(spark, table, copy)), 10)
    top = _materialize(top, f"{out}/top10")
    ordered = top.orderBy(*cons.ratio_order())
    sinks.write_text_report(ordered.select(ratio_report_line().alias("value")), f"{out}/merchant_ratio_report")
    return ordered


def ratio_report_line() -> F.Column:
    return sinks.report_line(
        F.col("Merchant_id").cast("string"), six_decimals("pos_ratio"),
        F.col("pos_cnt").cast("string"), F.col("total_cnt").cast("string"),
    )


def online_action_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant: online clicks, purchases, coupon receipts and redemptions."""
    return usage.online_action_funnel(online_scan(spark, data_dir, extra=True))


def online_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines occurring more than once, with copies and distinct files."""
    return oq.duplicate_lines(online_scan(spark, data_dir, extra=True))


def online_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per online log file."""
    return oq.file_audit(online_lines(spark, data_dir))


def late_online_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, lines dated more than 14 days before the file arrived."""
    return oq.late_lines(online_scan(spark, data_dir, extra=True))


def approx_coupon_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coupons with at least 1% of all online redemptions, with their use counts."""
    lines = usage.redemption_lines(online_scan(spark, data_dir)).select("coupon")
    return sketches.heavy_hitters(lines, "coupon", 0.01, "est_uses")


def approx_daily_online_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct online users per use day."""
    return sketches.daily_distinct_users(online_scan(spark, data_dir, extra=True))


TYPED_ONLINE_COLUMNS = [
    "file_name", "line_no", "User_id", "Merchant_id", "Action", "coupon",
    "Discount_rate", "Date_received", "use_date", "recv_day", "use_day",
]
QUARANTINE_ONLINE_COLUMNS = ["file_name", "line_no", "line", "file_time", "reason"]


def online_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed table of valid online lines; short and bad-merchant lines go to a quarantine table.

    The log is read once: every line is classified and written in one pass to
    a table divided by ``outcome`` (``typed`` or ``quarantine``; header lines
    are dropped). The typed table and the quarantine table are its two
    partitions; only quarantined rows keep the raw line.
    """
    from couponlens.functions.rules import compact_date

    out = out_dir or new_output_dir(spark, "online_log_ingest")
    classified = oq.classify_lines(online_lines(spark, data_dir))
    outcome = (
        F.when(F.col("kept") & F.col("Merchant_id").isNotNull(), F.lit("typed"))
        .when(F.col("reason").isin(oq.REASON_SHORT, oq.REASON_BAD_MERCHANT), F.lit("quarantine"))
    )
    rows = classified.select(
        "file_name",
        "line_no",
        F.col("user").alias("User_id"),
        "Merchant_id",
        F.col("action").alias("Action"),
        "coupon",
        F.col("discount").alias("Discount_rate"),
        F.col("received").alias("Date_received"),
        "use_date",
        compact_date("received").alias("recv_day"),
        compact_date("use_date").alias("use_day"),
        *(F.when(outcome == "quarantine", F.col(c)).alias(c) for c in ("line", "file_time")),
        "reason",
        outcome.alias("outcome"),
    ).where(F.col("outcome").isNotNull())
    sinks.write_parquet(rows, f"{out}/online_ingest", partition_by=["outcome"], open_files=2)
    return read_online_typed(spark, out)


def read_online_typed(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/online_ingest").where(F.col("outcome") == "typed").select(*TYPED_ONLINE_COLUMNS)


def read_online_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return (
        spark.read.parquet(f"{out_dir}/online_ingest")
        .where(F.col("outcome") == "quarantine")
        .select(*QUARANTINE_ONLINE_COLUMNS)
    )


def _ingest_sql() -> str:
    from couponlens.functions import duck_sql as q

    return f"""WITH {q.ONLINE_SCAN_CTE}
SELECT file_name, line_no, user_text AS User_id, {q.merchant_int('merchant')} AS Merchant_id, action AS Action,
       coupon, discount AS Discount_rate, received AS Date_received, use_date,
       {q.compact_date('received')} AS recv_day, {q.compact_date('use_date')} AS use_day
FROM online_scan WHERE {q.merchant_int('merchant')} IS NOT NULL"""


# Typed online lines as DuckDB SQL: the valid data lines the ingest job keeps.
ONLINE_LOG_INGEST_SQL = _ingest_sql()
