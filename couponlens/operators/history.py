"""What was known about a receipt's customer, store and coupon on the day it was received.

History is the offline log's coupon records. For a receipt of day ``t`` only
events dated before ``t`` count, so a model trained on these counts never sees
the future. Events are counted per id and day first; a running sum over the
days of an id then gives the totals as of each day. However many records a hot
store has, it takes one row per day into that sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponlens.functions import duck_sql as q
from couponlens.functions.rules import compact_date
from couponlens.operators.features import REDEMPTION_TRAINING_SAMPLES_SQL, SCORING_FEATURES_SQL

#: What the counts of each id column are called.
HISTORY_IDS = {"User_id": "user", "Merchant_id": "merchant", "Coupon_id": "coupon"}
HISTORY_COUNTS = [f"{who}_{what}" for who in HISTORY_IDS.values() for what in ("receipts", "uses")]
HISTORY_RATES = [f"{who}_use_rate" for who in HISTORY_IDS.values()]


def coupon_events(scanned: DataFrame) -> DataFrame:
    """The receipts and the uses of all coupon records: ids, ``day``, and 1 in ``receipt`` or in ``use``."""

    def event(date: str, receipt: int, use: int) -> F.Column:
        return F.struct(compact_date(date).alias("day"), F.lit(receipt).alias("receipt"), F.lit(use).alias("use"))

    both = F.array(event("Date_received", 1, 0), event("Date", 0, 1))
    records = scanned.where(F.col("Coupon_id").isNotNull())
    return records.select(*HISTORY_IDS, F.inline(both)).where(F.col("day").isNotNull())


def counts_before(events: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Events of each id before each wanted day: ``column, day`` and the id's two counts.

    The days to report are added as days without events, so one pass over an
    id's days serves both.
    """
    who = HISTORY_IDS[column]
    days = events.select(column, "day", "receipt", "use").unionByName(
        wanted.select(column, "day").distinct().withColumns({"receipt": F.lit(0), "use": F.lit(0)})
    )
    daily = days.where(F.col(column).isNotNull() & F.col("day").isNotNull()).groupBy(column, "day").agg(
        F.sum("receipt").alias("receipts"), F.sum("use").alias("uses")
    )
    earlier = Window.partitionBy(column).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(
        column, "day",
        F.sum("receipts").over(earlier).alias(f"{who}_receipts"),
        F.sum("uses").over(earlier).alias(f"{who}_uses"),
    )


def add_history(receipts: DataFrame, scanned: DataFrame) -> DataFrame:
    """Add the six counts to receipts that have the three ids and ``Date_received``; every row is kept.

    A missing id and a receipt date that does not parse give 0.
    """
    events = coupon_events(scanned)
    found = receipts.withColumn("day", compact_date("Date_received"))
    for column in HISTORY_IDS:
        found = found.join(counts_before(events, found, column), [column, "day"], "left")
    return found.select(*receipts.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in HISTORY_COUNTS])


def add_use_rates(with_counts: DataFrame) -> DataFrame:
    """Add each id's share of earlier receipts that were used, 0 without receipts."""
    rates = {
        f"{who}_use_rate": F.coalesce(F.try_divide(f"{who}_uses", f"{who}_receipts"), F.lit(0.0))
        for who in HISTORY_IDS.values()
    }
    return with_counts.withColumns(rates)


def _history_sql() -> str:
    counts = ",\n       ".join(
        f"(SELECT count(*) FILTER (WHERE {day} < r.t) FROM h WHERE h.{column} = r.{column}) AS {who}_{what}"
        for column, who in HISTORY_IDS.items()
        for what, day in (("receipts", "recv_date"), ("uses", "use_date"))
    )
    ids = "User_id, Merchant_id, Coupon_id, Date_received"
    return f"""WITH {q.OFFLINE_DATED_CTE},
h AS (SELECT * FROM offline_dated WHERE Coupon_id IS NOT NULL),
r AS (
  SELECT *, {q.compact_date('Date_received')} AS t FROM (
    SELECT 'offline' AS log, {ids} FROM ({REDEMPTION_TRAINING_SAMPLES_SQL}) a
    UNION ALL SELECT 'scoring', {ids} FROM ({SCORING_FEATURES_SQL}) b) both_logs)
SELECT log, {ids},
       {counts}
FROM r"""


# Earlier receipts and uses per receipt, each counted from the records themselves, as DuckDB SQL.
REDEMPTION_HISTORY_FEATURES_SQL = _history_sql()
