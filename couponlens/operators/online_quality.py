"""Ingest checks on the online log: skipped lines, bad merchants, duplicates, per-file audits.

All of these read the raw lines once and aggregate; per-file audits group by
``file_name`` (one row per file), and duplicate detection groups by the line
text after a per-(line, file) pre-aggregation, so a line repeated millions of
times still reaches the final aggregate as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlens.functions import duck_sql as q
from couponlens.functions.rules import ONLINE_HEADER, compact_date, merchant_int
from couponlens.sources.online import (
    REASON_BAD_MERCHANT,
    REASON_HEADER,
    REASON_SHORT,
    field,
    is_header,
    is_redemption,
    is_short,
    line_fields,
)

REASONS = [REASON_HEADER, REASON_SHORT, REASON_BAD_MERCHANT]


def classify_lines(lines: DataFrame, header: str = ONLINE_HEADER) -> DataFrame:
    """Every raw line with its scan outcome.

    Adds ``reason`` (``header``, ``short``, ``bad_merchant`` or NULL when the
    line is kept with a valid merchant), ``kept`` (passed the positional
    scan), the parsed fields and ``Merchant_id``.
    """
    f = F.col("_f")
    base = lines.withColumn("_f", line_fields("line"))
    header_line = is_header("line", header)
    short_line = ~header_line & is_short(f)
    kept = ~header_line & ~is_short(f)
    merchant = F.when(kept, field(f, 2))
    merchant_id = merchant_int(merchant)
    return base.select(
        "*",
        kept.alias("kept"),
        F.when(kept, field(f, 1)).alias("user"),
        merchant.alias("merchant"),
        F.when(kept, field(f, 3)).alias("action"),
        F.when(kept, field(f, 4)).alias("coupon"),
        F.when(kept, field(f, 5)).alias("discount"),
        F.when(kept, field(f, 6)).alias("received"),
        F.when(kept, field(f, 7)).alias("use_date"),
        merchant_id.alias("Merchant_id"),
        F.when(header_line, F.lit(REASON_HEADER))
        .when(short_line, F.lit(REASON_SHORT))
        .when(merchant_id.isNull(), F.lit(REASON_BAD_MERCHANT))
        .alias("reason"),
    ).drop("_f")


def scan_rejects(lines: DataFrame, header: str = ONLINE_HEADER) -> DataFrame:
    """Exactly three rows, ``reason, lines``: header copies, short lines and bad merchants.

    The counts come from one aggregate with three conditional counts and are
    laid out as rows with ``stack``, so a reason with no lines still shows 0.
    """
    reason = F.col("reason")
    counts = classify_lines(lines, header).agg(
        *[F.count_if(reason == F.lit(r)).alias(r) for r in REASONS]
    )
    return counts.select(
        F.expr(
            "stack(3, 'header', `header`, 'short', `short`, 'bad_merchant', `bad_merchant`) AS (reason, lines)"
        )
    )


def invalid_merchant_values(scanned: DataFrame) -> DataFrame:
    """Distinct invalid merchant texts with the number of scanned lines carrying each (NULL included)."""
    return (
        scanned.where(merchant_int("merchant").isNull())
        .groupBy("merchant")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def duplicate_lines(scanned_with_line: DataFrame) -> DataFrame:
    """Data lines occurring twice or more: ``line, copies, files``."""
    per_file = scanned_with_line.groupBy("line", "file_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("line")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("files"))
        .where(F.col("copies") >= 2)
    )


def file_audit(lines: DataFrame, header: str = ONLINE_HEADER) -> DataFrame:
    """One audit row per file: line counts by outcome, redemptions and the span of use dates."""
    c = classify_lines(lines, header)
    kept = F.col("kept")
    use_day = F.when(kept, compact_date("use_date"))
    return c.groupBy("file_name").agg(
        F.first("file_time").alias("file_time"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason") == F.lit(REASON_HEADER)).alias("header_lines"),
        F.count_if(F.col("reason") == F.lit(REASON_SHORT)).alias("short_lines"),
        F.count_if(kept).alias("data_lines"),
        F.count_if(F.col("reason") == F.lit(REASON_BAD_MERCHANT)).alias("bad_merchant"),
        F.count_if(kept & is_redemption()).alias("redemptions"),
        F.min(use_day).alias("first_use"),
        F.max(use_day).alias("last_use"),
    )


def utc_day(ts: str) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def late_lines(scanned_with_time: DataFrame, late_after_days: int = 14) -> DataFrame:
    """Per file, dated lines and those whose use day is over ``late_after_days`` before arrival."""
    dated = scanned_with_time.withColumn("_use", compact_date("use_date")).where(F.col("_use").isNotNull())
    arrival = utc_day("file_time")
    return dated.groupBy("file_name").agg(
        F.first("file_time").alias("file_time"),
        F.count(F.lit(1)).alias("dated_lines"),
        F.count_if(F.datediff(arrival, F.col("_use")) > late_after_days).alias("late_lines"),
        F.min("_use").alias("oldest_use"),
    )


_CLASSIFIED = f"""classified AS (
  SELECT l.file_name, l.line_no, l.file_time,
         l.line = {q.ONLINE_HEADER_SQL} AS is_header,
         l.line <> {q.ONLINE_HEADER_SQL} AND len(string_split(l.line, ',')) < 7 AS is_short,
         s.line_no IS NOT NULL AS kept,
         s.merchant, s.coupon, s.use_date,
         {q.merchant_int('s.merchant')} AS Merchant_id
  FROM online_lines l LEFT JOIN online_scan s ON l.file_name = s.file_name AND l.line_no = s.line_no
                                            AND l.line = s.line)"""

ONLINE_SCAN_REJECTS_SQL = f"""WITH {q.ONLINE_SCAN_CTE}, {_CLASSIFIED}
SELECT 'header' AS reason, count(*) FILTER (WHERE is_header) AS lines FROM classified
UNION ALL SELECT 'short', count(*) FILTER (WHERE is_short) FROM classified
UNION ALL SELECT 'bad_merchant', count(*) FILTER (WHERE kept AND Merchant_id IS NULL) FROM classified"""

INVALID_MERCHANT_VALUES_SQL = f"""WITH {q.ONLINE_SCAN_CTE}
SELECT merchant, count(*) AS lines FROM online_scan
WHERE {q.merchant_int('merchant')} IS NULL GROUP BY merchant"""

ONLINE_DUPLICATE_LINES_SQL = f"""WITH {q.ONLINE_SCAN_CTE}
SELECT line, count(*) AS copies, count(DISTINCT file_name) AS files
FROM online_scan GROUP BY line HAVING count(*) >= 2"""

ONLINE_FILE_AUDIT_SQL = f"""WITH {q.ONLINE_SCAN_CTE}, {_CLASSIFIED}
SELECT file_name, min(file_time) AS file_time, count(*) AS lines,
       count(*) FILTER (WHERE is_header) AS header_lines,
       count(*) FILTER (WHERE is_short) AS short_lines,
       count(*) FILTER (WHERE kept) AS data_lines,
       count(*) FILTER (WHERE kept AND Merchant_id IS NULL) AS bad_merchant,
       count(*) FILTER (WHERE kept AND coupon IS NOT NULL AND use_date IS NOT NULL) AS redemptions,
       min(CASE WHEN kept THEN {q.compact_date('use_date')} END) AS first_use,
       max(CASE WHEN kept THEN {q.compact_date('use_date')} END) AS last_use
FROM classified GROUP BY file_name"""

LATE_ONLINE_LINES_SQL = f"""WITH {q.ONLINE_SCAN_CTE},
d AS (SELECT file_name, file_time, {q.compact_date('use_date')} AS u,
             CAST(timezone('UTC', file_time) AS DATE) AS arrival
      FROM online_scan)
SELECT file_name, min(file_time) AS file_time, count(*) AS dated_lines,
       count(*) FILTER (WHERE datediff('day', u, arrival) > 14) AS late_lines,
       min(u) AS oldest_use
FROM d WHERE u IS NOT NULL GROUP BY file_name"""
