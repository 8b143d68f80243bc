"""Revenue reports by hospital, doctor and insurer, plus billing outliers and percentiles."""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.measures import (
    has_known_members,
    safe_divide,
    stay_days,
    total_or_zero,
)
from wardstar.operators.quantiles import exact_quantiles
from wardstar.schemas import AMOUNT, DOCTORS, FACTS, HOSPITALS, INSURERS
from wardstar.sources.scratch import materialize
from wardstar.sources.tables import Star

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


class BoundingBox(NamedTuple):
    """Inclusive latitude and longitude bounds, in degrees."""

    south: float
    north: float
    west: float
    east: float


def hospital_revenue(star: Star) -> DataFrame:
    """Return admissions, billing and bed days per hospital, ranked by billing. Ties share a rank.

    The unpartitioned ranking window runs after aggregation, on just one row per hospital.
    """
    totals = (
        star[FACTS]
        .groupBy("hospital_id")
        .agg(*_volume_aggregates(), F.sum(stay_days()).alias("stay_days"))
    )
    rank = F.rank().over(Window.orderBy(F.desc("total_billing")))
    return totals.join(star[HOSPITALS], "hospital_id", "left").select(
        "hospital_id", "hospital_name", *totals.columns[1:], rank.alias("revenue_rank")
    )


def hospital_map(star: Star, box: BoundingBox) -> DataFrame:
    """Return coordinates, volume and billing for the hospitals inside a bounding box."""
    hospitals_in_box = (
        star[HOSPITALS]
        .select(*HOSPITALS.columns)
        .filter(
            has_known_members("hospital_id")
            & F.col("hospital_latitude").between(box.south, box.north)
            & F.col("hospital_longitude").between(box.west, box.east)
        )
    )
    admissions, billing = _volume_aggregates()
    totals = (
        star[FACTS]
        .groupBy("hospital_id")
        .agg(
            admissions,
            F.count_distinct(
                F.when(has_known_members("patient_id"), F.col("patient_id"))
            ).alias("patients"),
            billing,
            F.sum(stay_days()).alias("stay_days"),
        )
        # Spark pushes this semi join below the aggregation when that requires no shuffle.
        .join(hospitals_in_box, "hospital_id", "left_semi")
    )
    return hospitals_in_box.join(totals, "hospital_id", "left").fillna(
        0, totals.columns[1:]
    )


def payer_mix(star: Star) -> DataFrame:
    """Return each insurer's share of a hospital's yearly admissions and billing."""
    year = F.year("admission_date").alias("admission_year")
    hospital_year_window = Window.partitionBy("hospital_id", "admission_year")

    def share_of_total(measure: str) -> Column:
        return safe_divide(F.col(measure), F.sum(measure).over(hospital_year_window))

    return (
        star[FACTS]
        .groupBy("hospital_id", year, "insurance_id")
        .agg(*_volume_aggregates())
        .join(star[INSURERS], "insurance_id", "left")
        .select(
            "hospital_id",
            "admission_year",
            "insurance_id",
            "insurance_provider",
            "admissions",
            "total_billing",
            share_of_total("admissions").alias("admission_share"),
            share_of_total("total_billing").alias("billing_share"),
        )
    )


def top_doctors(star: Star, top_n: int = 5) -> DataFrame:
    """Return the `top_n` doctors by billing in each hospital.

    Spark also applies the limit before the window's shuffle, so each task shuffles at most `top_n`
    doctors per hospital.
    """
    rank_window = Window.partitionBy("hospital_id").orderBy(
        F.desc("total_billing"), "doctor_id"
    )
    return (
        star[FACTS]
        .filter(has_known_members("hospital_id", "doctor_id"))
        .groupBy("hospital_id", "doctor_id")
        .agg(*_volume_aggregates(), F.avg(stay_days()).alias("mean_stay"))
        .withColumn("doctor_rank", F.row_number().over(rank_window))
        .filter(F.col("doctor_rank") <= top_n)
        .join(star[DOCTORS], "doctor_id", "left")
        .select(
            "hospital_id",
            "doctor_rank",
            "doctor_id",
            "doctor_name",
            "admissions",
            "total_billing",
            "mean_stay",
        )
    )


def billing_outliers(facts: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return the bills above Q3 + `iqr_multiplier` * IQR for their medical condition."""
    condition = F.lower("medical_condition").alias("medical_condition")
    # Null-safe join key: an empty string for a null condition, otherwise "=<condition>".
    join_key = F.concat_ws("=", F.lit(""), condition)
    billed_facts = facts.filter(F.isnotnull("billing_amount")).withColumn(
        "peers", join_key
    )
    probabilities = {"lower_quartile": Fraction(1, 4), "upper_quartile": Fraction(3, 4)}
    quartiles = exact_quantiles(
        billed_facts, "peers", "billing_amount", probabilities, bucket_width=1_000
    )
    q1, q3 = map(F.col, probabilities)
    return (
        billed_facts.join(materialize(quartiles, "quartiles"), "peers")
        .filter(F.col("billing_amount") > q3 + iqr_multiplier * (q3 - q1))
        .select("admission_id", "hospital_id", condition, "billing_amount", q1, q3)
    )


def billing_percentiles(facts: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each hospital's bills."""
    percentiles = (50, 90, 99)
    cents = (F.col("billing_amount") * 100).cast("long")
    estimates = F.percentile_approx(
        cents, [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        facts.filter(F.isnotnull("billing_amount"))
        .groupBy("hospital_id")
        .agg(F.count("*").alias("billed_admissions"), estimates.alias("cents"))
        .withColumns(
            {
                f"p{percent}_billing": (
                    F.get("cents", i).cast("decimal(14)") / 100
                ).cast(AMOUNT)
                for i, percent in enumerate(percentiles)
            }
        )
        .drop("cents")
    )


def _volume_aggregates() -> tuple[Column, Column]:
    return F.count("*").alias("admissions"), total_or_zero("billing_amount").alias(
        "total_billing"
    )
