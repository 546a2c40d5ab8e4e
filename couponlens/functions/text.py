"""Report text formats as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def six_decimals(c: Column | str) -> Column:
    """A double printed with exactly six decimals, correctly rounded, ties to even.

    ``format_number`` rounds the exact binary value half-even (1/128 prints
    0.007812); its thousands separators are removed.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.format_number(c, 6), ",", "")


def python_float_text(c: Column | str) -> Column:
    """A double as its shortest round-trip text in the familiar Python style.

    At least one digit follows the point (0.0, 0.5, 1.0, 0.333333); magnitudes
    below 1e-4 or from 1e16 up use an exponent with at least two digits
    (5e-06, 1.5e-05). Spark's own string cast gives the same shortest digits but
    switches to ``E`` notation below 1e-3 and from 1e7, so the digits are
    re-laid here.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = c.cast("string")
    sign = F.when(F.startswith(s, F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    body = F.regexp_replace(s, "^-", "")
    mantissa = F.regexp_extract(body, r"^([0-9.]+)E(-?[0-9]+)$", 1)
    exponent = F.regexp_extract(body, r"^([0-9.]+)E(-?[0-9]+)$", 2).try_cast("int")
    # Significant digits of the mantissa d.ddd, trailing zeros dropped (at least one kept).
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), r"(?<=.)0+$", "")
    short_mantissa = F.regexp_replace(mantissa, r"\.0$", "")
    exp_text = F.concat(
        F.when(exponent < 0, F.lit("e-")).otherwise(F.lit("e+")),
        F.lpad(F.abs(exponent).cast("string"), 2, "0"),
    )
    n_digits = F.length(digits)
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    plain_large = F.when(
        n_digits <= exponent + 1,
        F.concat(digits, F.repeat(F.lit("0"), exponent + 1 - n_digits), F.lit(".0")),
    ).otherwise(F.concat(F.substr(digits, F.lit(1), exponent + 1), F.lit("."), F.substr(digits, exponent + 2)))
    relaid = (
        F.when(exponent.isNull(), body)
        .when((exponent >= -4) & (exponent < 0), plain_small)
        .when((exponent >= 0) & (exponent < 16), plain_large)
        .otherwise(F.concat(short_mantissa, exp_text))
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).when(F.isnan(c), F.lit("nan")).otherwise(F.concat(sign, relaid))
