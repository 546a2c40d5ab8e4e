"""Quality checks on the offline log: per-column profile and exact-duplicate removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlens.functions import duck_sql as q
from couponlens.functions.rules import compact_date, decimal_number, merchant_int
from couponlens.sources.tables import OFFLINE_COLUMNS

# A discount is valid as a number, as ``fixed`` or as ``threshold:reduction`` with two numeric parts.
_TWO_PARTS = r"^[^:]*:[^:]*\z"


def _invalid_rules(v: F.Column) -> dict[str, F.Column]:
    """Per column, the test that a present value breaks its rule."""
    parts = F.split(v, ":", -1)
    discount_ok = (
        decimal_number(v).isNotNull()
        | (v == F.lit("fixed"))
        | (
            v.rlike(_TWO_PARTS)
            & decimal_number(F.get(parts, 0)).isNotNull()
            & decimal_number(F.get(parts, 1)).isNotNull()
        )
    )
    digits_only = v.rlike(r"^[0-9]+\z")
    return {
        "User_id": ~digits_only,
        "Merchant_id": merchant_int(v).isNull(),
        "Coupon_id": ~digits_only,
        "Discount_rate": ~discount_ok,
        "Distance": decimal_number(v).isNull(),
        "Date_received": compact_date(v).isNull(),
        "Date": compact_date(v).isNull(),
    }


def quality_profile(raw: DataFrame, scanned: DataFrame) -> DataFrame:
    """One row per column, also of an empty log: rows, missing, invalid and distinct present values.

    ``scanned`` holds the columns after the missing rule. The seven columns
    are unpivoted into ``(column_name, value, invalid)`` rows, so the distinct
    count is a grouped aggregate spread over the shuffle by (column, value).
    """
    checks = []
    for name in OFFLINE_COLUMNS:
        v = F.col(name)
        bad = _invalid_rules(v)[name]
        checks.append(F.struct(F.lit(name).alias("column_name"), v.alias("value"), (v.isNotNull() & bad).alias("invalid")))
    long = scanned.select(F.inline(F.array(*checks)))
    per_value = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("invalid").alias("n_invalid")
    )
    found = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"),
        F.sum("n_invalid").alias("invalid"),
        F.count_if(F.col("value").isNotNull()).alias("distinct_values"),
    )
    names = scanned.sparkSession.createDataFrame([(c,) for c in OFFLINE_COLUMNS], "column_name string")
    measures = ["rows", "missing", "invalid", "distinct_values"]
    return names.join(found, "column_name", "left").select(
        "column_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in measures]
    )


def distinct_records(scanned: DataFrame) -> DataFrame:
    """One row per distinct record (missing equal to missing) with its number of copies."""
    return scanned.groupBy(*OFFLINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def _duck_invalid(name: str) -> str:
    if name in ("User_id", "Coupon_id"):
        return f"NOT regexp_full_match({name}, '[0-9]+')"
    if name == "Merchant_id":
        return f"({q.merchant_int(name)}) IS NULL"
    if name == "Distance":
        return f"({q.decimal_number(name)}) IS NULL"
    if name in ("Date_received", "Date"):
        return f"({q.compact_date(name)}) IS NULL"
    return (
        f"NOT (({q.decimal_number(name)}) IS NOT NULL OR {name} = 'fixed' OR "
        f"(len(string_split({name}, ':')) = 2 AND ({q.decimal_number(f'split_part({name}, chr(58), 1)')}) IS NOT NULL "
        f"AND ({q.decimal_number(f'split_part({name}, chr(58), 2)')}) IS NOT NULL))"
    )


OFFLINE_QUALITY_PROFILE_SQL = "WITH " + q.OFFLINE_DATED_CTE + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS missing,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {_duck_invalid(c)}) AS invalid,
       count(DISTINCT {c}) AS distinct_values FROM offline_clean"""
    for c in OFFLINE_COLUMNS
)

OFFLINE_DISTINCT_RECORDS_SQL = f"""WITH {q.OFFLINE_DATED_CTE}
SELECT User_id, Merchant_id, Coupon_id, Discount_rate, Distance, Date_received, Date, count(*) AS copies
FROM offline_clean GROUP BY ALL"""
