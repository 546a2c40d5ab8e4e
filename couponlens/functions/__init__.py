"""Column expressions for the rules every job shares."""

from couponlens.functions.rules import (
    NULL_TOKEN,
    ONLINE_HEADER,
    compact_date,
    decimal_number,
    discount_terms,
    distance_value,
    lag_days,
    merchant_int,
    missing_to_null,
    null_token,
    used_within,
)
from couponlens.functions.text import python_float_text, six_decimals

__all__ = [
    "NULL_TOKEN",
    "ONLINE_HEADER",
    "compact_date",
    "decimal_number",
    "discount_terms",
    "distance_value",
    "lag_days",
    "merchant_int",
    "missing_to_null",
    "null_token",
    "python_float_text",
    "six_decimals",
    "used_within",
]
