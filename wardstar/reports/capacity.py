"""Length of stay and bed occupancy reports.

A stay occupies a bed on every night from its admission up to, but not including, its discharge.
Occupancy uses a sweep line over admissions and discharges, so a long stay is no more expensive to
process than a short one.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.dates import month_start
from wardstar.functions.measures import has_known_members, stay_days
from wardstar.operators.intervals import (
    compute_daily_depth,
    compute_overlap_runs,
    trim_overlaps,
)
from wardstar.operators.quantiles import reaches_quantile, with_running_count


def stay_summary(
    facts: DataFrame, by: Sequence[str] = ("medical_condition", "admission_type")
) -> DataFrame:
    """Summarize the length of stay distribution per group, ignoring case in the grouping columns.

    The exact median and 90th percentile are computed from a histogram of stay lengths.
    """
    group_columns = (F.lower(name).alias(name) for name in by)
    histogram = facts.groupBy(*group_columns, stay_days().alias("stay")).agg(
        F.count("*").alias("count"),
        F.count_if(F.isnull("discharge_date")).alias("open_stays"),
    )

    def min_stay_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("stay")))

    lower_median = min_stay_where(reaches_quantile(Fraction(1, 2)))
    upper_median = min_stay_where(F.col("reached") * 2 > F.col("group_size"))
    return (
        with_running_count(histogram, by, "stay")
        .groupBy(*by)
        .agg(
            F.sum("count").alias("admissions"),
            F.sum("open_stays").alias("open_stays"),
            (F.sum(F.col("stay") * F.col("count")) / F.sum("count")).alias("mean_stay"),
            ((lower_median + upper_median) / 2).alias("median_stay"),
            min_stay_where(reaches_quantile(Fraction(9, 10))).alias("p90_stay"),
            F.min("stay").alias("min_stay"),
            F.max("stay").alias("max_stay"),
        )
    )


def nightly_occupancy(facts: DataFrame) -> DataFrame:
    """Count occupied beds per hospital and night. Nights with no occupied beds are omitted."""
    occupancy = compute_daily_depth(_as_intervals(facts), ["hospital_id"])
    return occupancy.toDF("hospital_id", "night_date", "occupied_beds")


def monthly_peaks(facts: DataFrame) -> DataFrame:
    """Return the mean and peak nightly occupancy per hospital and month."""
    days_in_month = F.day(F.last_day("month_start"))
    # Order by occupied beds first; the day of the month breaks ties in favour of the earliest night.
    peak_sort_key = F.col("occupied_beds") * 32 - F.day("night_date")
    return (
        nightly_occupancy(facts)
        .withColumn("month_start", month_start("night_date"))
        .groupBy("hospital_id", "month_start")
        .agg(
            F.sum("occupied_beds").alias("bed_nights"),
            (F.sum("occupied_beds") / days_in_month).alias("mean_occupancy"),
            F.max("occupied_beds").alias("peak_beds"),
            F.max_by("night_date", peak_sort_key).alias("peak_night"),
        )
    )


def shared_rooms(facts: DataFrame) -> DataFrame:
    """Find rooms with multiple patients on one night. A patient's overlapping stays count once."""
    room_key = ["hospital_id", "room_number"]
    stays = facts.filter(
        has_known_members("hospital_id", "patient_id") & F.isnotnull("room_number")
    )
    patient_intervals = trim_overlaps(_as_intervals(stays), [*room_key, "patient_id"])
    return (
        compute_overlap_runs(patient_intervals, room_key)
        .filter(F.col("depth") > 1)
        .groupBy(*room_key)
        .agg(
            F.sum(F.datediff("stop", "start")).alias("shared_nights"),
            F.min("start").alias("first_shared_night"),
            F.max("depth").alias("max_patients"),
        )
    )


def _as_intervals(facts: DataFrame) -> DataFrame:
    return facts.withColumnsRenamed(
        {"admission_date": "start", "discharge_date": "stop"}
    )
