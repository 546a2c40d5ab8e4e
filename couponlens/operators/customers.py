"""Customers by what they did before: how they buy offline, and whether they were online before a receipt.

Records are reduced to one row per customer and day before anything is ordered
by day, so repeated records change nothing and the busiest customer takes one
row per day into a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponlens.functions import duck_sql as q
from couponlens.functions.rules import compact_date
from couponlens.sources.workspace import ensure_checkpoint_dir

SCORE_LEVELS = 5


def buying_habits(scanned: DataFrame) -> DataFrame:
    """``User_id, last_purchase, purchase_days, coupon_days`` of every customer with a purchase at any store."""
    bought = scanned.select(
        "User_id", compact_date("Date").alias("day"), F.col("Coupon_id").isNotNull().alias("with_coupon")
    ).dropna(subset=["User_id", "day"])
    days = bought.groupBy("User_id", "day").agg(F.max("with_coupon").alias("with_coupon"))
    return days.groupBy("User_id").agg(
        F.max("day").alias("last_purchase"),
        F.count(F.lit(1)).alias("purchase_days"),
        F.count_if("with_coupon").alias("coupon_days"),
    )


def level_scores(customers: DataFrame, column: str, name: str, levels: int = SCORE_LEVELS) -> DataFrame:
    """The score of each distinct value of ``column``: 1 plus the whole ``levels``-ths of customers below it."""
    values = customers.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.orderBy(column).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = values.select(
        column, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("below"), F.sum("n").over(everyone).alias("total")
    )
    return counted.select(column, F.expr(f"CAST(1 + {levels} * below div total AS INT)").alias(name))


def customer_segments(scanned: DataFrame) -> DataFrame:
    """Buying habits with exact recency and frequency scores from 1 to 5, relative to all customers.

    Both scored values are days or counts of days, so their tables hold at most
    one row per calendar day; that bounds the windows and the broadcasts.
    """
    ensure_checkpoint_dir(scanned.sparkSession)
    customers = buying_habits(scanned).checkpoint()
    recency = level_scores(customers, "last_purchase", "recency_score")
    frequency = level_scores(customers, "purchase_days", "frequency_score")
    return (
        customers.join(F.broadcast(recency), "last_purchase")
        .join(F.broadcast(frequency), "purchase_days")
        .select("User_id", "last_purchase", "purchase_days", "coupon_days", "recency_score", "frequency_score")
    )


def online_action_days(scanned: DataFrame) -> DataFrame:
    """Distinct ``User_id, day`` of the online log: the use day, else the receipt day."""
    day = F.coalesce(compact_date("use_date"), compact_date("received"))
    return scanned.select(F.col("user").alias("User_id"), day.alias("day")).dropna().distinct()


def redemption_by_days_since_online(receipt_rows: DataFrame, action_days: DataFrame) -> DataFrame:
    """Receipts and uses by the days since the customer's last online action before the receipt day.

    Receipts are counted per customer and day and put in one order with the
    action days, so the last action is a running maximum, not a range join.
    """
    received = receipt_rows.groupBy("User_id", F.col("recv_date").alias("day")).agg(
        F.count(F.lit(1)).alias("receipts"), F.count_if(F.col("label") == 1.0).alias("used")
    )
    actions = action_days.select("User_id", "day", F.col("day").alias("action"))
    days = received.unionByName(actions, allowMissingColumns=True).groupBy("User_id", "day").agg(
        F.sum("receipts").alias("receipts"), F.sum("used").alias("used"), F.max("action").alias("action")
    )
    earlier = Window.partitionBy("User_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    since = F.datediff("day", F.max("action").over(earlier))
    return (
        days.withColumn("days_since", since)
        .where(F.col("receipts").isNotNull())
        .groupBy("days_since")
        .agg(F.sum("receipts").alias("receipts"), F.sum("used").alias("used_15d"))
        .withColumn("rate", F.col("used_15d") / F.col("receipts"))
    )


# Recency and frequency scores from each customer's rank among all, as DuckDB SQL.
CUSTOMER_SEGMENTS_SQL = f"""WITH {q.OFFLINE_DATED_CTE},
customers AS (
  SELECT User_id, max(use_date) AS last_purchase, count(DISTINCT use_date) AS purchase_days,
         count(DISTINCT use_date) FILTER (WHERE Coupon_id IS NOT NULL) AS coupon_days
  FROM offline_dated WHERE User_id IS NOT NULL AND use_date IS NOT NULL GROUP BY 1)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER () AS frequency_score
FROM customers"""

# The last online action before each receipt, looked up receipt by receipt, as DuckDB SQL.
ONLINE_ACTIVITY_BEFORE_RECEIPT_SQL = f"""WITH {q.RECEIPTS_CTE},
{q.ONLINE_SCAN_CTE},
actions AS (
  SELECT user_text, coalesce({q.compact_date('use_date')}, {q.compact_date('received')}) AS day FROM online_scan),
looked_up AS (
  SELECT label, datediff('day', (SELECT max(day) FROM actions a WHERE a.user_text = r.User_id AND a.day < r.recv_date),
                         recv_date) AS days_since
  FROM receipts r)
SELECT days_since, count(*) AS receipts, count(*) FILTER (WHERE label = 1.0) AS used_15d,
       count(*) FILTER (WHERE label = 1.0) / count(*) AS rate
FROM looked_up GROUP BY 1"""
