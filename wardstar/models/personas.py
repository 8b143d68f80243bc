"""Split patient records into personas, each representing a single person.

Patients are keyed by name, gender and blood type, so different people can share a record. Age
distinguishes them: one person's admissions imply at most two birth years, which are adjacent.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.keys import match_key
from wardstar.functions.measures import has_known_members, zero_if_null
from wardstar.models.stays import plausible_age
from wardstar.operators.numbering import number_rows
from wardstar.schemas import FACTS, PATIENT_FIELDS, PATIENTS
from wardstar.sources.tables import Star

# Persona attributes that take the most frequent value across the persona's admissions.
MODAL_FIELDS = ("birth_year", "hospital_id", "insurance_id")


def build_personas(star: Star) -> DataFrame:
    """Return one row per patient record and run of adjacent birth years, with a dense `persona_id`.

    Each persona has the record's normalized identity fields, its `MODAL_FIELDS` and an `admissions`
    count. Admissions without a plausible age are assigned to the record's oldest persona. Every
    record has at least one persona.
    """
    records = star[PATIENTS].filter(has_known_members("patient_id"))
    records = records.select(
        "patient_id", *(match_key(f).alias(f) for f in PATIENT_FIELDS)
    )
    personas = records.join(
        _aggregate_persona_attributes(star[FACTS]), "patient_id", "left"
    )
    personas = personas.withColumn("admissions", zero_if_null("admissions"))
    return number_rows(personas, ["patient_id", "birth_year"], "persona_id")


def _aggregate_persona_attributes(facts: DataFrame) -> DataFrame:
    birth_year = (F.year("admission_date") - plausible_age()).cast("long")
    dim_keys = (
        F.when(has_known_members(name), F.col(name)).alias(name)
        for name in MODAL_FIELDS[1:]
    )
    yearly_counts = (
        facts.filter(has_known_members("patient_id"))
        .select(
            "patient_id",
            birth_year.alias("year"),
            birth_year.alias("birth_year"),
            *dim_keys,
        )
        .unpivot(["patient_id", "year"], None, "habit", "value")
        .groupBy("patient_id", "year", "habit", "value")
        .count()
    )
    # Partition size is bounded by distinct birth years, hospitals and insurers, not by fact count.
    year_window = Window.partitionBy("patient_id").orderBy("year")
    # A gap in birth years starts a new persona. The running count includes all rows of the same year.
    starts_persona = F.col("year") - F.lag("year").over(year_window) > 1
    persona_counts = (
        yearly_counts.withColumn("starts_persona", starts_persona)
        .withColumn("persona", F.count_if("starts_persona").over(year_window))
        .groupBy("patient_id", "persona", "habit", "value")
        .agg(F.sum("count").alias("count"))
    )

    def get_mode(field: str) -> Column:
        is_candidate = (F.col("habit") == field) & F.isnotnull("value")
        return F.max_by(
            "value", F.when(is_candidate, F.struct("count", "value"))
        ).alias(field)

    is_birth_year = F.col("habit") == "birth_year"
    return (
        persona_counts.groupBy("patient_id", "persona")
        .agg(
            *map(get_mode, MODAL_FIELDS),
            F.min(F.when(is_birth_year, F.col("value"))).alias("earliest_birth_year"),
            F.max(F.when(is_birth_year, F.col("value"))).alias("latest_birth_year"),
            F.sum(F.when(is_birth_year, F.col("count"))).alias("admissions"),
        )
        .drop("persona")
    )
