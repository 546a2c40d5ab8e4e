"""Shared parsing rules, written as Spark column expressions.

Every rule here is a pure expression over columns, so it stays inside
whole-stage code generation and is pushed into scans and aggregations by
Catalyst. No rule raises on bad input: under ANSI mode a plain ``cast`` of junk
text raises, so the rules guard each cast with a pattern and use ``try_*``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the log files write for a missing value.
NULL_TOKEN = "null"

# Header line that starts every online log file.
ONLINE_HEADER = "User_id,Merchant_id,Action,Coupon_id,Discount_rate,Date_received,Date"

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Optional sign and ASCII digits, the shape of an integer merchant id.
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Exactly eight ASCII digits, the shape of a compact yyyyMMdd date.
_COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"
# White space that is dropped around a number.
_WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token(c: Column | str) -> Column:
    """Online rule: a field that is exactly ``null`` is missing; all else is kept."""
    return F.nullif(_col(c), F.lit(NULL_TOKEN))


def missing_to_null(c: Column | str) -> Column:
    """Offline rule: NULL, empty text and exactly ``null`` are missing."""
    c = _col(c)
    return F.when(c.isNull() | (c == F.lit("")) | (c == F.lit(NULL_TOKEN)), F.lit(None).cast("string")).otherwise(c)


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(_WHITE_SPACE))


def decimal_number(c: Column | str) -> Column:
    """Text read as a decimal number after trimming white space, else NULL."""
    t = trim_space(c)
    return F.when(t.rlike(_DECIMAL_PATTERN), t.try_cast("double"))


def compact_date(c: Column | str) -> Column:
    """The date rule: exactly eight ASCII digits ``yyyyMMdd`` naming a real day, else NULL.

    No trimming is done, so `` 20160302`` does not parse, and neither do
    ``2016011``, ``2016-03-01`` or ``20160230``.
    """
    c = _col(c)
    # Year 0000 parses in Spark as 1 BC; it names no day of the calendar the logs use.
    shaped = c.rlike(_COMPACT_DATE_PATTERN) & ~c.startswith("0000")
    return F.when(shaped, F.try_to_date(c, "yyyyMMdd"))


def merchant_int(c: Column | str) -> Column:
    """A merchant id as a 32-bit integer, or NULL when the text is not one.

    Valid text, after trimming white space, is an optional sign and ASCII
    digits whose value fits a signed 32-bit integer; leading zeros are allowed,
    so ``0045045`` and `` 45045 `` are both merchant 45045.
    """
    t = trim_space(c)
    return F.when(t.rlike(_INTEGER_PATTERN), t.try_cast("int"))


def distance_value(c: Column | str) -> Column:
    """Distance class as a number; -1.0 for a missing or unreadable distance."""
    return F.coalesce(decimal_number(c), F.lit(-1.0))


def discount_terms(c: Column | str) -> dict[str, Column]:
    """Decode a discount text into the four model features.

    ``is_manjian`` is 1.0 when the text holds an ASCII colon ("spend X, save Y").
    The threshold and reduction are the first two colon-separated parts read as
    numbers (NULL when a part is empty or junk, 0.0 for a rate).
    ``discount_rate_f`` is the fraction of the price paid: ``(X - Y) / X`` for a
    well-formed threshold above 0, else the text as a rate, else 1.0. A missing
    discount decodes to 0.0, 0.0, 0.0, 1.0.
    """
    c = _col(c)
    is_threshold = F.coalesce(F.instr(c, ":") > 0, F.lit(False))
    parts = F.split(c, ":", -1)
    threshold = decimal_number(F.get(parts, 0))
    reduction = decimal_number(F.get(parts, 1))
    paid_after_threshold = F.when(
        is_threshold & (threshold > 0) & reduction.isNotNull(),
        F.try_divide(threshold - reduction, threshold),
    )
    return {
        "is_manjian": F.when(is_threshold, F.lit(1.0)).otherwise(F.lit(0.0)),
        "manjian_threshold": F.when(is_threshold, threshold).otherwise(F.lit(0.0)),
        "manjian_reduction": F.when(is_threshold, reduction).otherwise(F.lit(0.0)),
        "discount_rate_f": F.coalesce(paid_after_threshold, decimal_number(c), F.lit(1.0)),
    }


def lag_days(received: Column | str, used: Column | str) -> Column:
    """Signed days from the receipt day to the use day (NULL unless both are dates)."""
    return F.datediff(_col(used), _col(received))


def used_within(lag: Column, horizon_days: int = 15) -> Column:
    """Label 1.0 when the use falls 0 to ``horizon_days`` days after receipt, both ends included."""
    return F.when(lag.between(0, horizon_days), F.lit(1.0)).otherwise(F.lit(0.0))
