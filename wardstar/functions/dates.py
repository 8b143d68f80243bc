"""Parsing and formatting of upload dates, and date arithmetic for hospital stays."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHORT_DATE_PATTERN = r"\A[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}\z"
# Two-digit years at or above the pivot map to the 1900s.
_CENTURY_PIVOT = "69"


def parse_short_date(text: Column) -> Column:
    """Parse DD-MM-YY as a date from 1969 to 2068. Other formats and invalid dates return null."""
    day = F.substring_index(text, "-", 1)
    month = F.substring_index(F.substring_index(text, "-", 2), "-", -1)
    year = F.substring_index(text, "-", -1)
    century = F.when(year >= _CENTURY_PIVOT, "19").otherwise("20")
    iso_text = F.concat_ws("-", F.concat(century, year), month, day)
    return F.when(text.rlike(_SHORT_DATE_PATTERN), iso_text.try_cast("date"))


def format_short_date(date_col: Column | str) -> Column:
    """Format a date as DD-MM-YY."""
    return F.date_format(date_col, "dd-MM-yy")


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def is_in_months(date_col: str, month_starts: Iterable[date]) -> Column:
    """Check whether a date is in any given month, using ranges for Parquet predicate pushdown."""
    ranges: list[list[date]] = []
    for start in sorted(month_starts):
        if not ranges or ranges[-1][1] < start:
            ranges.append([start, start])
        ranges[-1][1] = (start + timedelta(31)).replace(day=1)

    def build_predicate(date_ranges: list[list[date]]) -> Column:
        if middle := len(date_ranges) // 2:
            return build_predicate(date_ranges[:middle]) | build_predicate(
                date_ranges[middle:]
            )
        [(range_start, range_end)] = date_ranges
        return F.expr(
            f"{date_col} >= DATE '{range_start}' AND {date_col} < DATE '{range_end}'"
        )

    return build_predicate(ranges) if ranges else F.lit(False)


def length_of_stay(
    admission_date: Column | str, discharge_date: Column | str
) -> Column:
    """Return days from admission to discharge, or 0 if the discharge date is null or earlier."""
    return F.greatest(F.datediff(discharge_date, admission_date), F.lit(0))
