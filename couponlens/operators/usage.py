"""Coupon usage in the online log: redemption counts, rankings and concentration.

A redemption is a scanned line whose coupon and use date are both present;
empty or junk dates count as present. Coupons are compared as written, so
``fixed``, ``Fixed`` and ``fixed `` are three coupons. Counting is a plain
``groupBy().count()``: the partial aggregate before the shuffle folds a hot
coupon (``fixed`` holds most redemptions) into one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlens.functions import duck_sql as q
from couponlens.functions.rules import compact_date
from couponlens.operators.ranking import top_k_per_group
from couponlens.sources.online import is_redemption

def usage_order() -> list:
    """Sort order of the ranking."""
    return [F.desc("uses"), F.asc("coupon")]


def redemption_lines(scanned: DataFrame) -> DataFrame:
    return scanned.where(is_redemption())


def count_uses(scanned: DataFrame) -> DataFrame:
    """``coupon, uses`` over redemption lines, in no order."""
    return redemption_lines(scanned).groupBy("coupon").agg(F.count(F.lit(1)).alias("uses"))


def coupon_usage_counts(scanned: DataFrame) -> DataFrame:
    """``coupon, uses`` over redemption lines, most used first, ties by coupon text."""
    return count_uses(scanned).orderBy(*usage_order())


def coupon_usage_top(counts: DataFrame, k: int = 10) -> DataFrame:
    """First ``k`` rows of the usage ranking (a top-k, not a full sort)."""
    return counts.orderBy(*usage_order()).limit(k)


def coupon_usage_by_month(scanned: DataFrame) -> DataFrame:
    """Redemptions per coupon and ``yyyy-MM`` month of use; NULL month for unparseable dates."""
    return (
        redemption_lines(scanned)
        .withColumn("month", F.date_format(compact_date("use_date"), "yyyy-MM"))
        .groupBy("coupon", "month")
        .agg(F.count(F.lit(1)).alias("uses"))
    )


def coupon_usage_concentration(counts: DataFrame, k: int = 10) -> DataFrame:
    """One row: total redemptions, number of coupons, the top coupon and the top-k share.

    The totals and the top-k sum are two one-row aggregates stacked with a
    union and folded together, so no join is needed.
    """
    totals = counts.agg(
        F.sum("uses").alias("redemptions"),
        F.count(F.lit(1)).alias("coupons"),
        F.min_by("coupon", F.struct(-F.col("uses"), F.col("coupon"))).alias("top_coupon"),
        F.max("uses").alias("top_uses"),
        F.lit(None).cast("bigint").alias("top_k_uses"),
    )
    top_k = coupon_usage_top(counts, k).agg(
        F.lit(None).cast("bigint").alias("redemptions"),
        F.lit(None).cast("bigint").alias("coupons"),
        F.lit(None).cast("string").alias("top_coupon"),
        F.lit(None).cast("bigint").alias("top_uses"),
        F.sum("uses").alias("top_k_uses"),
    )
    both = totals.unionByName(top_k).agg(
        F.coalesce(F.max("redemptions"), F.lit(0)).alias("redemptions"),
        F.coalesce(F.max("coupons"), F.lit(0)).alias("coupons"),
        F.max("top_coupon").alias("top_coupon"),
        F.max("top_uses").alias("top_uses"),
        F.max("top_k_uses").alias("top_k_uses"),
    )
    return both.select(
        "redemptions",
        "coupons",
        "top_coupon",
        "top_uses",
        F.when(F.col("redemptions") > 0, F.col("top_uses") / F.col("redemptions")).alias("top_share"),
        F.when(F.col("redemptions") > 0, F.col("top_k_uses") / F.col("redemptions")).alias(f"top{k}_share"),
    )


def merchant_top_used_coupons(scanned_with_merchant: DataFrame, k: int = 3) -> DataFrame:
    """Per valid merchant, its ``k`` coupons redeemed most often, ties by coupon text."""
    per_pair = (
        scanned_with_merchant.where(F.col("Merchant_id").isNotNull() & is_redemption())
        .groupBy("Merchant_id", "coupon")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    ranked = top_k_per_group(per_pair, ["Merchant_id"], [F.desc("uses"), F.asc("coupon")], k)
    return ranked.select("Merchant_id", "rank", "coupon", "uses")


COUPON_USAGE_COUNTS_SQL = f"""WITH {q.ONLINE_SCAN_CTE}
SELECT coupon, count(*) AS uses
FROM online_scan WHERE coupon IS NOT NULL AND use_date IS NOT NULL
GROUP BY coupon ORDER BY uses DESC, coupon"""

COUPON_USAGE_TOP10_SQL = f"""SELECT * FROM ({COUPON_USAGE_COUNTS_SQL}) c ORDER BY uses DESC, coupon LIMIT 10"""

COUPON_USAGE_BY_MONTH_SQL = f"""WITH {q.ONLINE_SCAN_CTE}
SELECT coupon, strftime({q.compact_date('use_date')}, '%Y-%m') AS month, count(*) AS uses
FROM online_scan WHERE coupon IS NOT NULL AND use_date IS NOT NULL
GROUP BY 1, 2"""

COUPON_USAGE_CONCENTRATION_SQL = f"""WITH {q.ONLINE_SCAN_CTE},
c AS (SELECT coupon, count(*) AS uses FROM online_scan
      WHERE coupon IS NOT NULL AND use_date IS NOT NULL GROUP BY coupon),
r AS (SELECT *, row_number() OVER (ORDER BY uses DESC, coupon) AS rn FROM c)
SELECT coalesce(sum(uses), 0)::BIGINT AS redemptions, count(*) AS coupons,
       max(CASE WHEN rn = 1 THEN coupon END) AS top_coupon,
       max(CASE WHEN rn = 1 THEN uses END) AS top_uses,
       max(CASE WHEN rn = 1 THEN uses END) / sum(uses) AS top_share,
       sum(CASE WHEN rn <= 10 THEN uses END) / sum(uses) AS top10_share
FROM r"""

MERCHANT_TOP_USED_COUPONS_SQL = f"""WITH {q.ONLINE_SCAN_CTE},
p AS (SELECT {q.merchant_int('merchant')} AS Merchant_id, coupon, count(*) AS uses
      FROM online_scan
      WHERE {q.merchant_int('merchant')} IS NOT NULL AND coupon IS NOT NULL AND use_date IS NOT NULL
      GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY Merchant_id ORDER BY uses DESC, coupon) AS rank FROM p)
SELECT Merchant_id, rank::INTEGER AS rank, coupon, uses FROM r WHERE rank <= 3"""


def online_action_funnel(scanned_extra: DataFrame) -> DataFrame:
    """Per valid merchant: lines by action (click 0, purchase 1, coupon received 2, other) and redemptions.

    Shows how far online customers go at each store, from browsing to
    buying to redeeming; ``redemption_rate`` is redemptions over coupon
    receipts (NULL without receipts).
    """
    from couponlens.functions.rules import merchant_int

    a = F.col("action")
    rows = scanned_extra.withColumn("Merchant_id", merchant_int("merchant")).where(F.col("Merchant_id").isNotNull())
    counts = rows.groupBy("Merchant_id").agg(
        F.count_if(a == F.lit("0")).alias("clicks"),
        F.count_if(a == F.lit("1")).alias("purchases"),
        F.count_if(a == F.lit("2")).alias("coupon_receipts"),
        F.count_if(a.isNull() | ~a.isin("0", "1", "2")).alias("other_actions"),
        F.count_if(is_redemption()).alias("redemptions"),
    )
    return counts.withColumn(
        "redemption_rate",
        F.when(F.col("coupon_receipts") > 0, F.col("redemptions") / F.col("coupon_receipts")),
    )


ONLINE_ACTION_FUNNEL_SQL = f"""WITH {q.ONLINE_SCAN_CTE}
SELECT {q.merchant_int('merchant')} AS Merchant_id,
       count(*) FILTER (WHERE action = '0') AS clicks,
       count(*) FILTER (WHERE action = '1') AS purchases,
       count(*) FILTER (WHERE action = '2') AS coupon_receipts,
       count(*) FILTER (WHERE action IS NULL OR action NOT IN ('0', '1', '2')) AS other_actions,
       count(*) FILTER (WHERE coupon IS NOT NULL AND use_date IS NOT NULL) AS redemptions,
       CASE WHEN count(*) FILTER (WHERE action = '2') > 0
            THEN (count(*) FILTER (WHERE coupon IS NOT NULL AND use_date IS NOT NULL))
                 / count(*) FILTER (WHERE action = '2') END AS redemption_rate
FROM online_scan WHERE {q.merchant_int('merchant')} IS NOT NULL GROUP BY 1"""
