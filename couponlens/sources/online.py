"""Positional scan of the raw online log.

The online log arrives as CSV text lines with no quoting. The jobs read it by
field position: field 2 is the merchant, field 4 the coupon and field 7 the
use date (1-based). Every line exactly equal to the header is dropped wherever
it stands, and lines with fewer than seven comma-separated fields are dropped;
extra trailing fields are ignored. A field that is exactly ``null`` is missing;
any other text, including empty text and ``NULL``, is kept as written.

The scan is one narrow projection over the ``line`` column: ``split`` with a
limit of eight parts keeps the field array small even for lines thousands of
characters long, and no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponlens.functions.rules import ONLINE_HEADER, merchant_int, null_token

# Fields are split at every comma; eight parts hold fields 1-7 and the rest of the line.
_SPLIT_LIMIT = 8
_MIN_FIELDS = 7

REASON_HEADER = "header"
REASON_SHORT = "short"
REASON_BAD_MERCHANT = "bad_merchant"


def line_fields(line: Column | str = "line") -> Column:
    """The first seven comma-separated fields of a line, the rest folded into an eighth."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, ",", _SPLIT_LIMIT)


def field(fields: Column, position: int) -> Column:
    """Field at a 1-based position, with the ``null`` token made NULL."""
    return null_token(F.get(fields, position - 1))


def is_header(line: Column | str = "line", header: str = ONLINE_HEADER) -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return line == F.lit(header)


def is_short(fields: Column) -> Column:
    return F.size(fields) < _MIN_FIELDS


def scan_reason(lines: DataFrame, header: str = ONLINE_HEADER) -> Column:
    """Why a raw line is skipped by the scan: ``header``, ``short`` or NULL when kept."""
    fields = line_fields("line")
    return F.when(is_header("line", header), F.lit(REASON_HEADER)).when(is_short(fields), F.lit(REASON_SHORT))


def positional_scan(lines: DataFrame, header: str = ONLINE_HEADER, extra: bool = False) -> DataFrame:
    """Parse raw online lines into ``file_name, line_no, merchant, coupon, use_date``.

    With ``extra`` the other fields (user, action, discount, receipt date) and
    the line text and arrival time are kept too, for the jobs that need them.
    """
    fields = line_fields("line")
    kept = lines.where(~is_header("line", header)).withColumn("_f", fields).where(~is_short(F.col("_f")))
    f = F.col("_f")
    cols = [
        F.col("file_name"),
        F.col("line_no"),
        field(f, 2).alias("merchant"),
        field(f, 4).alias("coupon"),
        field(f, 7).alias("use_date"),
    ]
    if extra:
        cols += [
            field(f, 1).alias("user"),
            field(f, 3).alias("action"),
            field(f, 5).alias("discount"),
            field(f, 6).alias("received"),
            F.col("line"),
            F.col("file_time"),
        ]
    return kept.select(*cols)


def with_merchant_id(scanned: DataFrame) -> DataFrame:
    """Add ``Merchant_id``, the merchant text as a 32-bit integer or NULL when invalid."""
    return scanned.withColumn("Merchant_id", merchant_int("merchant"))


def is_redemption(coupon: str = "coupon", use_date: str = "use_date") -> Column:
    """A line redeems a coupon when both coupon and use date are present."""
    return F.col(coupon).isNotNull() & F.col(use_date).isNotNull()


def consumption_class(coupon: str = "coupon", use_date: str = "use_date") -> Column:
    """negative (received, unused), normal (no coupon), positive (used) or none."""
    c, d = F.col(coupon), F.col(use_date)
    return (
        F.when(c.isNotNull() & d.isNull(), F.lit("negative"))
        .when(c.isNull() & d.isNotNull(), F.lit("normal"))
        .when(c.isNotNull() & d.isNotNull(), F.lit("positive"))
        .otherwise(F.lit("none"))
    )


def _positional_scan_sql() -> str:
    from couponlens.functions.duck_sql import ONLINE_SCAN_CTE

    return f"WITH {ONLINE_SCAN_CTE}\nSELECT file_name, line_no, merchant, coupon, use_date FROM online_scan"


# The positional scan as DuckDB SQL over the online_lines table.
ONLINE_POSITIONAL_SCAN_SQL = _positional_scan_sql()
