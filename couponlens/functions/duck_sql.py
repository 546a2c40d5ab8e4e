"""The shared rules as DuckDB SQL expressions, used to state reference queries.

Each function returns SQL text for one rule of ``couponlens.functions.rules``,
so the reference queries that check the Spark jobs read like the jobs do.
"""

from __future__ import annotations

ONLINE_HEADER_SQL = "'User_id,Merchant_id,Action,Coupon_id,Discount_rate,Date_received,Date'"


def trim_space(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def missing(x: str) -> str:
    return f"CASE WHEN {x} = '' OR {x} = 'null' THEN NULL ELSE {x} END"


def compact_date(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') AND NOT starts_with({x}, '0000') "
        f"THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END"
    )


def merchant_int(x: str) -> str:
    t = trim_space(x)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def decimal_number(x: str) -> str:
    t = trim_space(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def distance_value(x: str) -> str:
    return f"coalesce({decimal_number(x)}, -1.0)"


def discount_terms(x: str) -> dict[str, str]:
    is_t = f"coalesce(strpos({x}, ':') > 0, false)"
    thr = decimal_number(f"split_part({x}, ':', 1)")
    red = f"(CASE WHEN len(string_split({x}, ':')) >= 2 THEN {decimal_number(f'split_part({x}, chr(58), 2)')} END)"
    paid = f"(CASE WHEN {is_t} AND {thr} > 0 AND {red} IS NOT NULL THEN ({thr} - {red}) / {thr} END)"
    return {
        "is_manjian": f"(CASE WHEN {is_t} THEN 1.0 ELSE 0.0 END)",
        "manjian_threshold": f"(CASE WHEN {is_t} THEN {thr} ELSE 0.0 END)",
        "manjian_reduction": f"(CASE WHEN {is_t} THEN {red} ELSE 0.0 END)",
        "discount_rate_f": f"coalesce({paid}, {decimal_number(x)}, 1.0)",
    }


def share6(num: str, den: str) -> str:
    """num / den rounded half up to six decimals, exactly, in integer arithmetic."""
    return f"((2000000 * {num} + {den}) // (2 * {den})) / 1000000.0"


def label(recv: str, use: str) -> str:
    return f"(CASE WHEN datediff('day', {recv}, {use}) BETWEEN 0 AND 15 THEN 1.0 ELSE 0.0 END)"


# The positional scan of the online log as a CTE named online_scan.
ONLINE_SCAN_CTE = f"""online_scan AS (
  SELECT file_name, line_no, line, file_time,
         nullif(f[1], 'null') AS user_text,
         nullif(f[2], 'null') AS merchant,
         nullif(f[3], 'null') AS action,
         nullif(f[4], 'null') AS coupon,
         nullif(f[5], 'null') AS discount,
         nullif(f[6], 'null') AS received,
         nullif(f[7], 'null') AS use_date
  FROM (SELECT *, string_split(line, ',') AS f FROM online_lines WHERE line <> {ONLINE_HEADER_SQL}) s
  WHERE len(f) >= 7)"""

# Merchant consumption counts per valid integer merchant, as a CTE named consumption.
CONSUMPTION_CTE = f"""consumption AS (
  SELECT {merchant_int('merchant')} AS Merchant_id,
         count(*) FILTER (WHERE coupon IS NOT NULL AND use_date IS NULL) AS Negative,
         count(*) FILTER (WHERE coupon IS NULL AND use_date IS NOT NULL) AS Normal,
         count(*) FILTER (WHERE coupon IS NOT NULL AND use_date IS NOT NULL) AS Positive
  FROM online_scan
  WHERE {merchant_int('merchant')} IS NOT NULL
  GROUP BY 1)"""

# Offline records after the missing rule, with parsed dates, as a CTE named offline_dated.
OFFLINE_DATED_CTE = f"""offline_clean AS (
  SELECT {missing('User_id')} AS User_id, {missing('Merchant_id')} AS Merchant_id,
         {missing('Coupon_id')} AS Coupon_id, {missing('Discount_rate')} AS Discount_rate,
         {missing('Distance')} AS Distance, {missing('Date_received')} AS Date_received,
         {missing('Date')} AS Date
  FROM offline_records),
offline_dated AS (
  SELECT *, {compact_date('Date_received')} AS recv_date, {compact_date('Date')} AS use_date
  FROM offline_clean)"""

# Offline coupon receipts (coupon present, receipt date parsing) with lag and label, as CTE receipts.
RECEIPTS_CTE = f"""{OFFLINE_DATED_CTE},
receipts AS (
  SELECT *, datediff('day', recv_date, use_date) AS lag_days, {label('recv_date', 'use_date')} AS label
  FROM offline_dated
  WHERE Coupon_id IS NOT NULL AND recv_date IS NOT NULL)"""
