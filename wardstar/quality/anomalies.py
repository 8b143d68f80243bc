"""Anomaly checks for records that satisfy every constraint but are mutually inconsistent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.keys import match_key
from wardstar.functions.measures import has_known_members, zero_if_null, total_or_zero
from wardstar.functions.text import is_blank
from wardstar.schemas import FACTS, INSURERS, TOTAL, UNKNOWN_NAME
from wardstar.sources.tables import Star
from wardstar.warehouse.facts import FACT_COLUMN_RENAMES

# Fields that can change in a re-sent admission without producing a new business key or patient.
_COMPARED_FIELDS = (
    "age",
    "discharge_date",
    "admission_type",
    "medication",
    "test_results",
    "insurance_provider",
)


def ignored_corrections(staging: DataFrame, star: Star) -> DataFrame:
    """Return staged values that differ from the stored fact but that the load will not apply."""
    insurer = F.col("insurance_provider")
    staged = staging.withColumn(
        "insurance_provider", F.when(is_blank(insurer), UNKNOWN_NAME).otherwise(insurer)
    ).select("source_admission_id", F.struct(*_COMPARED_FIELDS).alias("staged"))
    comparisons = (
        F.struct(
            F.lit(field).alias("field_name"),
            F.col(FACT_COLUMN_RENAMES.get(field, field))
            .cast("string")
            .alias("stored_value"),
            F.col("staged")[field].cast("string").alias("staged_value"),
        )
        for field in _COMPARED_FIELDS
    )
    return (
        star[FACTS]
        .join(staged, "source_admission_id")
        .join(star[INSURERS], INSURERS.id, "left")
        .select(FACTS.id, F.inline(F.array(*comparisons)))
        .filter(~match_key("stored_value").eqNullSafe(match_key("staged_value")))
    )


def find_double_billed_stays(facts: DataFrame) -> DataFrame:
    """Return stays stored more than once, with the amount billed in excess of the final bill."""
    stay_key = ["patient_id", "hospital_id", "admission_date"]
    final_bill = zero_if_null(F.max_by("billing_amount", FACTS.id))
    return (
        facts.filter(has_known_members("patient_id"))
        .groupBy(*stay_key, "doctor_id", F.lower("medical_condition"))
        .agg(
            F.min(FACTS.id).alias("first_admission_id"),
            F.count("*").alias("fact_count"),
            F.count_distinct("source_admission_id").alias("distinct_keys"),
            total_or_zero("billing_amount").alias("total_billing"),
            (total_or_zero("billing_amount") - final_bill)
            .cast(TOTAL)
            .alias("excess_billing"),
        )
        .filter(F.col("fact_count") > 1)
        .select(
            "first_admission_id",
            *stay_key,
            "fact_count",
            "distinct_keys",
            "total_billing",
            "excess_billing",
        )
    )


def find_inconsistent_ages(facts: DataFrame) -> DataFrame:
    """Return patients whose recorded ages imply birth years more than one year apart."""
    birth_year = F.year("admission_date").cast("long") - F.col("age_at_admission")
    earliest = F.col("earliest_birth_year")
    latest = F.col("latest_birth_year")
    return (
        facts.filter(has_known_members("patient_id") & F.isnotnull("age_at_admission"))
        .groupBy("patient_id", "admission_date")
        .agg(
            F.count("*").alias("admissions"),
            F.min(birth_year).alias("earliest_birth_year"),
            F.max(birth_year).alias("latest_birth_year"),
        )
        .groupBy("patient_id")
        .agg(
            F.sum("admissions").alias("admissions"),
            F.min(earliest).alias("earliest_birth_year"),
            F.max(latest).alias("latest_birth_year"),
            F.count_if(earliest < latest).alias("same_day_conflicts"),
        )
        .filter(latest - earliest > 1)
    )
