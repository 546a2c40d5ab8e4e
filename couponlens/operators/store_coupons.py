"""What coupons do for a store: visits around coupons left unused, and money saved and expected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponlens.functions import duck_sql as q
from couponlens.functions.rules import compact_date, discount_terms, merchant_int

#: Days after an unused receipt, its own day included, and as many days before it, in which a purchase counts.
DAYS_AFTER = (0, 15)
DAYS_BEFORE = (1, 16)


def unused_coupon_visits(scanned: DataFrame) -> DataFrame:
    """Per store: unused coupon receipts, and those whose customer bought there without a coupon after or before.

    Receipts and purchases of a customer at a store are counted per day and put
    in one order. The nearest purchase on each side decides, so no receipt
    meets every purchase.
    """
    store = merchant_int("Merchant_id")
    received, bought = compact_date("Date_received"), compact_date("Date")
    has_coupon = F.col("Coupon_id").isNotNull()
    unused = has_coupon & F.col("Date").isNull() & received.isNotNull()
    # Without a customer a purchase belongs to nobody's receipt.
    plain = ~has_coupon & F.col("User_id").isNotNull() & bought.isNotNull()
    events = scanned.select(
        "User_id",
        store.alias("Merchant_id"),
        F.when(unused, received).when(plain, bought).alias("day"),
        F.when(unused, 1).otherwise(0).alias("unused"),
        F.when(plain, bought).alias("bought"),
    ).dropna(subset=["Merchant_id", "day"])
    days = events.groupBy("User_id", "Merchant_id", "day").agg(
        F.sum("unused").alias("unused"), F.max("bought").alias("bought")
    )
    ordered = Window.partitionBy("User_id", "Merchant_id").orderBy("day")
    following = F.min("bought").over(ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    previous = F.max("bought").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    seen = days.withColumns(
        {
            "after": F.datediff(following, "day").between(*DAYS_AFTER),
            "before": F.datediff("day", previous).between(*DAYS_BEFORE),
        }
    ).where("unused > 0")
    return seen.groupBy("Merchant_id").agg(
        F.sum("unused").alias("unused"),
        F.sum(F.when(F.col("after"), F.col("unused")).otherwise(0)).alias("bought_after"),
        F.sum(F.when(F.col("before"), F.col("unused")).otherwise(0)).alias("bought_before"),
    )


def coupon_budget(scanned: DataFrame, expected: DataFrame) -> DataFrame:
    """Per store, what used coupons have saved and what receipts still open are expected to save.

    ``expected`` holds ``Merchant_id, manjian_reduction, Probability``, one row per
    open receipt. A coupon saves the reduction of its "spend X, save Y" terms;
    rate coupons count as 0, as no prices are known. Missing and invalid stores
    share one row. Both sides are summed in one aggregate.
    """
    saving = discount_terms("Discount_rate")["manjian_reduction"]
    store = merchant_int("Merchant_id").alias("Merchant_id")
    used = scanned.where(F.col("Coupon_id").isNotNull() & compact_date("Date").isNotNull())
    past = used.select(store, saving.alias("saved"), F.lit(1).alias("uses"))
    chance = F.col("Probability")
    to_come = expected.select(
        store, F.lit(1).alias("receipts"), chance.alias("expected_uses"),
        (chance * F.col("manjian_reduction")).alias("expected_saved"),
    )
    both = past.unionByName(to_come, allowMissingColumns=True)

    def total(column: str, zero: object) -> F.Column:
        return F.coalesce(F.sum(column), F.lit(zero)).alias(column)

    return both.groupBy("Merchant_id").agg(
        total("uses", 0), total("saved", 0.0),
        total("receipts", 0), total("expected_uses", 0.0), total("expected_saved", 0.0),
    )


# Plain purchases around every unused receipt, looked up receipt by receipt, as DuckDB SQL.
UNUSED_COUPON_VISITS_SQL = f"""WITH {q.OFFLINE_DATED_CTE},
r AS (
  SELECT User_id, {q.merchant_int('Merchant_id')} AS store, recv_date FROM offline_dated
  WHERE Coupon_id IS NOT NULL AND recv_date IS NOT NULL AND Date IS NULL),
p AS (
  SELECT DISTINCT User_id, {q.merchant_int('Merchant_id')} AS store, use_date FROM offline_dated
  WHERE Coupon_id IS NULL AND use_date IS NOT NULL),
seen AS (
  SELECT store,
    EXISTS (SELECT 1 FROM p WHERE p.User_id = r.User_id AND p.store = r.store
            AND p.use_date BETWEEN r.recv_date AND r.recv_date + 15) AS after,
    EXISTS (SELECT 1 FROM p WHERE p.User_id = r.User_id AND p.store = r.store
            AND p.use_date BETWEEN r.recv_date - 16 AND r.recv_date - 1) AS before
  FROM r WHERE store IS NOT NULL)
SELECT store AS Merchant_id, count(*) AS unused, count(*) FILTER (WHERE after) AS bought_after,
       count(*) FILTER (WHERE before) AS bought_before
FROM seen GROUP BY 1"""
