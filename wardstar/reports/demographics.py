"""Patient demographics and distinct patient counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.measures import has_known_members, total
from wardstar.schemas import FACTS, PATIENTS, UNKNOWN_NAME
from wardstar.sources.tables import Star

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def age_band(age: Column) -> Column:
    return (
        F.when(age >= 65, "65+")
        .when(age >= 40, "40-64")
        .when(age >= 18, "18-39")
        .when(age >= 0, "0-17")
        .otherwise("unknown")
    )


def demographic_slices(star: Star) -> DataFrame:
    """Aggregate admissions and billing by gender, age band and blood type, with all subtotals.

    Facts are pre-aggregated per patient before the join, and per slice before the cube expands them.
    """
    slice_columns = ["gender", "age_band", "blood_type"]
    sums = [
        F.sum("admissions").alias("admissions"),
        total("total_billing").alias("total_billing"),
    ]
    unknown = F.lit(UNKNOWN_NAME)
    return (
        star[FACTS]
        .groupBy("patient_id", age_band(F.col("age_at_admission")).alias("age_band"))
        .agg(
            F.count("*").alias("admissions"),
            total("billing_amount").alias("total_billing"),
        )
        .join(star[PATIENTS], "patient_id", "left")
        .groupBy(
            F.lower(F.coalesce("gender", unknown)).alias("gender"),
            "age_band",
            F.upper(F.coalesce("blood_type", unknown)).alias("blood_type"),
        )
        .agg(*sums)
        .cube(*slice_columns)
        .agg(F.grouping_id().cast("int").alias("rollup_level"), *sums)
        .select("rollup_level", *slice_columns, "admissions", "total_billing")
    )


def estimate_distinct_patients(facts: DataFrame) -> DataFrame:
    """Estimate distinct patients per hospital and year, and across all hospitals or years.

    Subtotals are unions of the finest-grained sketches, so the facts are read and hashed only once.
    """
    return (
        facts.filter(has_known_members("patient_id"))
        .groupBy("hospital_id", F.year("admission_date").alias("admission_year"))
        .agg(
            F.count("*").alias("admissions"),
            F.hll_sketch_agg("patient_id", _SKETCH_BITS).alias("sketch"),
        )
        .cube("hospital_id", "admission_year")
        .agg(
            F.sum("admissions").alias("admissions"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_patients"),
        )
    )
