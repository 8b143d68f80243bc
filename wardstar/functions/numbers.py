"""Parse numeric strings. Malformed input and values that overflow their type become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstar.schemas import AMOUNT, DEGREES, INTEGER

_MANTISSA = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_DECIMAL_PATTERN = rf"\A{_MANTISSA}\z"
_SCIENTIFIC_PATTERN = rf"\A{_MANTISSA}[eE][+-]?[0-9]++\z"
_EPSILON = 1e-9
_DOUBLE_PRECISION_DIGITS = 15


def strip_currency(text: Column) -> Column:
    """Remove dollar signs and thousands separators."""
    return F.replace(F.replace(text, F.lit("$")), F.lit(","))


def number_text(text: Column) -> Column:
    """Return `text` if it is ASCII digits with an optional sign, point and exponent, else null.

    A negligible value such as `1e-999999999` is returned as `0`, because a decimal cast would
    try to expand all of its digits.
    """
    scientific = F.when(F.abs(text.try_cast("double")) < _EPSILON, "0").otherwise(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text).when(
        text.rlike(_SCIENTIFIC_PATTERN), scientific
    )


def to_amount(number: Column) -> Column:
    """Cast a `number_text` result to an absolute two-decimal amount; negatives are sign errors."""
    return F.abs(number.try_cast(AMOUNT))


def to_age(number: Column) -> Column:
    """Truncate a `number_text` result to an age in whole years: 45.6 becomes 45.

    Short values are cast via double, which is as accurate for them as decimal and much faster.
    """
    fits_in_double = F.octet_length(number) <= _DOUBLE_PRECISION_DIGITS
    as_decimal = F.regexp_replace(number, r"\.[0-9]++\z", ".0").try_cast(
        "decimal(38,27)"
    )
    return F.when(
        fits_in_double, number.try_cast("double").try_cast(INTEGER)
    ).otherwise(as_decimal.try_cast(INTEGER))


def to_degrees(number: Column) -> Column:
    """Cast a `number_text` result to a coordinate with six decimal places."""
    return number.try_cast(DEGREES)
