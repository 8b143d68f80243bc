"""Measures and predicates shared across jobs."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstar.functions.dates import length_of_stay
from wardstar.schemas import COORDINATE_FIELDS, TOTAL, UNKNOWN_ID


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(amount: Column | str) -> Column:
    """Sum amounts or partial sums and cast to `TOTAL`. Return null if there are no values."""
    return F.sum(amount).cast(TOTAL)


def total_or_zero(amount: Column | str) -> Column:
    return zero_if_null(total(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning null when `denominator` is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def has_known_members(*id_columns: str) -> Column:
    """Check that none of the foreign keys references the unknown dimension member."""
    return all_of(F.col(name) != UNKNOWN_ID for name in id_columns)


def stay_days() -> Column:
    """Return a fact row's length of stay in days."""
    return length_of_stay("admission_date", "discharge_date")


def is_discharged() -> Column:
    """Check whether a fact row has a valid discharge date, on or after its admission date."""
    return F.col("discharge_date") >= F.col("admission_date")


def coordinate_pair() -> Column:
    """Return latitude and longitude as a struct, or null if either is null.

    Aggregating the two fields separately could produce a location that is not in the data.
    """
    has_coordinates = all_of(F.isnotnull(name) for name in COORDINATE_FIELDS)
    return F.when(has_coordinates, F.struct(*COORDINATE_FIELDS))
