"""Case-mix adjusted comparison of hospitals against network-wide averages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.measures import (
    is_discharged,
    has_known_members,
    zero_if_null,
    safe_divide,
    stay_days,
    total_or_zero,
)
from wardstar.reports.demographics import age_band
from wardstar.reports.journeys import with_readmitted


def build_scorecard(facts: DataFrame) -> DataFrame:
    """Return observed and expected bed days, billing and readmissions per hospital and year.

    A case group is a discharge year, age band, condition and admission type. The expected value
    for each discharge is the mean of its case group across all hospitals.
    """
    facts = facts.filter(has_known_members("patient_id"))
    case_group = F.struct(
        F.year("discharge_date").alias("year"),
        age_band(F.col("age_at_admission")),
        F.lower("medical_condition"),
        F.lower("admission_type"),
    )
    measures = {
        "discharges": F.count("*"),
        "stay_days": F.sum(stay_days()),
        "billed": F.count("billing_amount"),
        "billing": F.sum("billing_amount"),
    }
    discharge_totals = (
        facts.filter(is_discharged())
        .groupBy(
            "patient_id",
            F.col("discharge_date").alias("day"),
            "hospital_id",
            case_group.alias("kind"),
        )
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    readmitted = F.sum(F.when(F.col("readmitted"), F.col("discharges")).otherwise(0))
    case_totals = (
        with_readmitted(discharge_totals, facts)
        .groupBy("hospital_id", "kind")
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            readmitted.alias("readmitted")
        )
    )

    # Each case group now has one row per hospital, so common groups do not skew the window.
    window = Window.partitionBy("kind")

    def compute_expected(outcome: str, count: str) -> Column:
        return F.col(count) * safe_divide(
            F.sum(outcome).over(window), F.sum(count).over(window)
        )

    expected_measures = {
        "expected_stay_days": compute_expected("stay_days", "discharges"),
        "expected_billing": zero_if_null(compute_expected("billing", "billed")),
        "expected_readmitted": compute_expected("readmitted", "discharges"),
    }
    expected_stay_days, expected_billing, expected_readmitted = (
        F.sum(name).alias(name) for name in expected_measures
    )
    return (
        case_totals.withColumns(expected_measures)
        .groupBy("hospital_id", F.col("kind.year").alias("discharge_year"))
        .agg(
            F.sum("discharges").alias("discharges"),
            F.sum("stay_days").alias("stay_days"),
            expected_stay_days,
            total_or_zero("billing").alias("total_billing"),
            expected_billing,
            F.sum("readmitted").alias("readmitted"),
            expected_readmitted,
        )
    )
