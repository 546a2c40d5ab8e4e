"""Streaming online jobs: running counts, the merchant table upsert, audits, watermarked days, scoring.

Every ``start_*`` function takes a streaming DataFrame (see ``sources``),
an output folder and a checkpoint folder, and returns the started
``StreamingQuery``. Running totals live in Spark's state store, which is
checkpointed with the query's progress; outputs are written per micro-batch
with idempotent writes (``sinks``). ``read_*`` functions turn an output
folder back into the job's result.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from couponlens.functions.rules import compact_date
from couponlens.operators import consumption as cons
from couponlens.operators import online_quality as oq
from couponlens.operators.features import scoring_features
from couponlens.operators.model import predictions
from couponlens.sources.offline import scoring_scan
from couponlens.sources.online import is_redemption, positional_scan, with_merchant_id
from couponlens.sources.sinks import ensure_database
from couponlens.streaming import sinks

CONSUMPTION_TABLE = "couponlens.online_consumption_table"
TABLE_BUCKETS = 16


SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
#: Fewest parts of the running totals: a session may start before all its executors have joined.
LEAST_STATE_PARTS = 8


def state_parts(spark: SparkSession) -> int:
    """Parts in which a stream keeps its running totals: one for each core, at most the session's shuffle partitions."""
    cores = max(spark.sparkContext.defaultParallelism, LEAST_STATE_PARTS)
    return min(cores, int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)))


CHECKPOINT_FILES_CONF = "spark.sql.streaming.checkpointFileManagerClass"
LOCAL_CHECKPOINT_FILES = (
    "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
)


def checkpoint_settings(spark: SparkSession, checkpoint_dir: str) -> dict[str, str]:
    """How a stream writes the files of its checkpoint folder.

    Every micro-batch saves its progress and each part of its totals in files
    of their own, which are renamed when whole. On a local or mounted disk
    Spark's default way starts several ``readlink`` processes for each rename,
    which takes longer than the work of a small batch; a plain rename is as
    safe there. Other stores, and a session that names a way, keep theirs.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_dir)
    scheme = path.getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme()
    if scheme != "file" or spark.conf.get(CHECKPOINT_FILES_CONF, None):
        return {}
    return {CHECKPOINT_FILES_CONF: LOCAL_CHECKPOINT_FILES}


@contextmanager
def _session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Settings for a stream, which takes them when it starts; the session gets its own back at once."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _start_with_totals(writer: DataStreamWriter, spark: SparkSession, checkpoint_dir: str) -> StreamingQuery:
    """Start a stream that keeps running totals, in as many parts as ``state_parts`` says.

    Every micro-batch loads and saves each part, also those it has no rows for,
    so with many more parts than cores a small batch would mostly wait for
    that. A restarted stream keeps the parts that its checkpoint has.
    """
    settings = {SHUFFLE_PARTITIONS_CONF: str(state_parts(spark))} | checkpoint_settings(spark, checkpoint_dir)
    with _session_settings(spark, settings):
        return writer.start()


def _start(df: DataFrame, name: str, checkpoint_dir: str, trigger: dict | None, mode: str = "update", batch_fn=None):
    writer = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    return _start_with_totals(writer, df.sparkSession, checkpoint_dir)


def coupon_counts(lines: DataFrame) -> DataFrame:
    """Running redemption count per coupon text."""
    return positional_scan(lines).where(is_redemption()).groupBy("coupon").agg(F.count(F.lit(1)).alias("uses"))


SNAPSHOT_EVERY = 50


def start_coupon_usage_counts(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None, snapshot_every: int = SNAPSHOT_EVERY
) -> StreamingQuery:
    """Keep per-coupon redemption counts current; each batch writes the coupons it changed."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sinks.write_upsert_batch(batch, out_dir, batch_id, ["coupon"], snapshot_every)

    return _start(coupon_counts(lines), "coupon_usage_counts", checkpoint_dir, trigger, batch_fn=upsert)


def read_coupon_usage_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.latest_per_key(spark, out_dir, ["coupon"])


def weekly_coupon_counts(lines: DataFrame) -> DataFrame:
    """Running redemptions per coupon, week of use and week the line arrived; weeks are given as their Monday."""
    scanned = positional_scan(lines, extra=True).where(is_redemption())
    use_week = F.trunc(compact_date("use_date"), "week").alias("use_week")
    arrival_week = F.trunc(oq.utc_day("file_time"), "week").alias("arrival_week")
    return scanned.groupBy("coupon", use_week, arrival_week).agg(F.count(F.lit(1)).alias("uses"))


def start_coupon_usage_by_arrival_week(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None, snapshot_every: int = SNAPSHOT_EVERY
) -> StreamingQuery:
    """Show how much late lines add to past weeks: counts by week of use, kept apart by week of arrival."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sinks.write_upsert_batch(batch, out_dir, batch_id, ["coupon", "use_week", "arrival_week"], snapshot_every)

    return _start(weekly_coupon_counts(lines), "coupon_usage_by_arrival_week", checkpoint_dir, trigger, batch_fn=upsert)


def read_coupon_usage_by_arrival_week(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.latest_per_key(spark, out_dir, ["coupon", "use_week", "arrival_week"])


def daily_redemption_counts(lines: DataFrame) -> DataFrame:
    """Running redemptions per use day (dated lines only), and those of coupon ``fixed``."""
    dated = positional_scan(lines).where(is_redemption()).withColumn("day", compact_date("use_date"))
    return (
        dated.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("redemptions"), F.count_if(F.col("coupon") == F.lit("fixed")).alias("fixed_redemptions"))
    )


def start_daily_redemptions(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None, snapshot_every: int = SNAPSHOT_EVERY
) -> StreamingQuery:
    """Redemptions per use day; a late line updates its own day however late it comes."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sinks.write_upsert_batch(batch, out_dir, batch_id, ["day"], snapshot_every)

    return _start(daily_redemption_counts(lines), "daily_redemptions", checkpoint_dir, trigger, batch_fn=upsert)


def read_daily_redemptions(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.latest_per_key(spark, out_dir, ["day"])


def start_watermarked_daily_redemptions(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, lateness_days: int = 14, trigger: dict | None = None
) -> StreamingQuery:
    """Daily redemptions that close each day once the watermark passes it; later lines are dropped.

    Event time is the use day at midnight UTC; the watermark trails the latest
    use day seen by ``lateness_days``. A closed day is appended once to a
    Parquet folder, whose commit log makes the append exactly-once.

    A use dated after its file's arrival is an error that would close every day
    before it. Such lines are left out; the query's progress counts them as
    ``future_dated`` in its observed metrics.
    """
    dated = positional_scan(lines, extra=True).where(is_redemption()).withColumn("_day", compact_date("use_date"))
    future = F.coalesce(F.col("_day") > oq.utc_day("file_time"), F.lit(False))
    checked = dated.withColumn("_future", future).observe("use_days", F.count_if("_future").alias("future_dated"))
    events = checked.where(F.col("_day").isNotNull() & ~F.col("_future")).withColumn(
        "event_time", F.timestamp_seconds(F.unix_date("_day").cast("bigint") * F.lit(86400))
    )
    days = (
        events.withWatermark("event_time", f"{lateness_days} days")
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("redemptions"), F.count_if(F.col("coupon") == F.lit("fixed")).alias("fixed_redemptions"))
        .select(
            F.date_from_unix_date((F.unix_seconds(F.col("window.start")) / F.lit(86400)).cast("int")).alias("day"),
            "redemptions",
            "fixed_redemptions",
        )
    )
    writer = (
        days.writeStream.queryName("watermarked_daily_redemptions")
        .outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return _start_with_totals(writer, lines.sparkSession, checkpoint_dir)


def merchant_counts(lines: DataFrame) -> DataFrame:
    """Running negative, normal and positive counts per valid merchant."""
    scanned = with_merchant_id(positional_scan(lines))
    c, d = F.col("coupon"), F.col("use_date")
    return (
        scanned.where(F.col("Merchant_id").isNotNull())
        .groupBy("Merchant_id")
        .agg(
            F.count_if(c.isNotNull() & d.isNull()).alias("Negative"),
            F.count_if(c.isNull() & d.isNotNull()).alias("Normal"),
            F.count_if(c.isNotNull() & d.isNotNull()).alias("Positive"),
        )
    )


def _bucketed(df: DataFrame, buckets: int) -> DataFrame:
    return cons.conform_consumption(df).withColumn("bucket", F.pmod(F.col("Merchant_id"), F.lit(buckets)))


def create_merchant_table(spark: SparkSession, table: str = CONSUMPTION_TABLE, buckets: int = TABLE_BUCKETS) -> None:
    """(Re)create the merchant table empty, divided into ``buckets`` partitions by merchant id."""
    empty = _bucketed(spark.createDataFrame([], cons.CONSUMPTION_SCHEMA), buckets)
    ensure_database(spark, table)
    writer = empty.write.mode("overwrite").format("parquet").partitionBy("bucket")
    # With this option an overwriting insert replaces only the partitions it has rows for.
    writer.option("partitionOverwriteMode", "dynamic").saveAsTable(table)


def upsert_merchants(
    spark: SparkSession, changed: DataFrame, table: str = CONSUMPTION_TABLE, buckets: int = TABLE_BUCKETS
) -> None:
    """Replace the rows of changed merchants with their new totals and insert new merchants.

    Only the partitions (buckets) holding a changed merchant are rewritten,
    with a dynamic partition overwrite: the new files are written aside and
    take the place of the old ones when all are there, so the write may read
    the table.
    """
    changed = changed.persist()
    new_rows = _bucketed(changed, buckets)
    touched = [row["bucket"] for row in new_rows.select("bucket").distinct().collect()]
    kept = (
        spark.table(table)
        .where(F.col("bucket").isin(touched))
        .join(new_rows.select("Merchant_id"), "Merchant_id", "left_anti")
    )
    merged = kept.select(*new_rows.columns).unionByName(new_rows)
    merged.repartition("bucket").write.insertInto(table, overwrite=True)
    changed.unpersist()


def start_merchant_consumption_upsert(
    lines: DataFrame,
    checkpoint_dir: str,
    table: str = CONSUMPTION_TABLE,
    trigger: dict | None = None,
    top_dir: str | None = None,
    buckets: int = TABLE_BUCKETS,
) -> StreamingQuery:
    """Upsert per-merchant totals into ``table`` after each batch.

    With ``top_dir`` each batch also writes the current top ten merchants by
    positive share, recomputed over the whole table.
    """
    spark = lines.sparkSession

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_merchants(spark, batch, table, buckets)
        if top_dir is not None:
            top = cons.positive_ratio_top(spark.table(table).drop("bucket"), 10)
            sinks.write_batch(top, top_dir, batch_id)

    return _start(merchant_counts(lines), "merchant_consumption_upsert", checkpoint_dir, trigger, batch_fn=upsert)


def read_merchant_table(spark: SparkSession, table: str = CONSUMPTION_TABLE) -> DataFrame:
    return spark.table(table).select("Merchant_id", "Negative", "Normal", "Positive")


def read_top10_merchants(spark: SparkSession, top_dir: str) -> DataFrame:
    return sinks.latest_snapshot(spark, top_dir).orderBy(*cons.ratio_order())


def _start_file_totals(totals: DataFrame, name: str, out_dir: str, checkpoint_dir: str, trigger: dict | None):
    """Keep one row per log file current; a file may arrive in several parts, over several batches."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sinks.write_upsert_batch(batch, out_dir, batch_id, ["file_name"], SNAPSHOT_EVERY)

    return _start(totals, name, checkpoint_dir, trigger, batch_fn=upsert)


def start_file_audit(lines: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Audit each arriving log file: line counts by outcome, redemptions and use days."""
    return _start_file_totals(oq.file_audit(lines), "file_audit", out_dir, checkpoint_dir, trigger)


def start_late_lines(lines: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Count the dated and the late lines of each arriving log file."""
    totals = oq.late_lines(positional_scan(lines, extra=True))
    return _start_file_totals(totals, "late_lines", out_dir, checkpoint_dir, trigger)


def read_file_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.latest_per_key(spark, out_dir, ["file_name"])


def start_receipt_scoring(
    receipts: DataFrame, model_path: str, out_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Score arriving receipts with a saved model, appending one prediction per kept receipt."""
    model = PipelineModel.load(model_path)
    scored = predictions(model, scoring_features(scoring_scan(receipts)))
    return (
        scored.writeStream.queryName("receipt_scoring")
        .outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir)
