"""Patient journey reports across consecutive stays. The unknown patient is excluded.

No step collects all of a patient's facts, so the reports tolerate skew from a placeholder patient
with millions of stays.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.measures import (
    is_discharged,
    has_known_members,
    total,
    total_or_zero,
)
from wardstar.operators.adjacency import find_adjacent_pairs
from wardstar.operators.asof import with_nearest_event
from wardstar.operators.intervals import with_chain_start
from wardstar.schemas import FACTS, PATIENTS, TOTAL
from wardstar.sources.tables import Star

READMISSION_DAYS = 30


def with_readmitted(discharges: DataFrame, facts: DataFrame) -> DataFrame:
    """Add a `readmitted` flag. Rows must be distinct, with a `patient_id` and discharge `day`."""
    admissions = facts.select(
        "patient_id", F.col("admission_date").alias("day")
    ).distinct()
    joined = with_nearest_event(
        discharges, admissions, "patient_id", READMISSION_DAYS, "ahead"
    )
    return joined.withColumn("readmitted", F.isnotnull("event")).drop("event")


def readmission_rates(facts: DataFrame) -> DataFrame:
    """Return the share of discharges readmitted 1 to 30 days later, per hospital and year."""
    facts = facts.filter(has_known_members("patient_id"))
    day = F.col("discharge_date").alias("day")
    discharges = (
        facts.filter(is_discharged()).groupBy("patient_id", day, "hospital_id").count()
    )
    return (
        with_readmitted(discharges, facts)
        .groupBy("hospital_id", F.year("day").alias("discharge_year"))
        .agg(
            F.sum("count").alias("discharges"),
            F.sum(F.when(F.col("readmitted"), F.col("count")).otherwise(0)).alias(
                "readmitted"
            ),
        )
        .withColumn("readmission_rate", F.col("readmitted") / F.col("discharges"))
    )


def care_episodes(facts: DataFrame) -> DataFrame:
    """Merge each patient's stays that share at least one day into episodes, across hospitals."""
    last_day = F.greatest("admission_date", "discharge_date")
    daily = (
        facts.filter(has_known_members("patient_id"))
        .groupBy("patient_id", F.col("admission_date").alias("start"))
        .agg(
            F.date_add(F.max(last_day), 1).alias("stop"),
            F.count("*").alias("admissions"),
            F.sum("billing_amount").alias("billing"),
            # The set size is bounded by the number of hospitals, regardless of the fact count.
            F.collect_set("hospital_id").alias("hospital_ids"),
        )
    )
    # Exploding the hospitals duplicates each daily row; sum only the first to avoid double counting.
    is_first_copy = F.col("position") == 0
    episode_end = F.date_sub(F.max("stop"), 1)
    return (
        with_chain_start(daily, ["patient_id"])
        .withColumnRenamed("chain_start", "episode_start")
        .select("*", F.posexplode("hospital_ids").alias("position", "hospital_id"))
        .groupBy("patient_id", "episode_start")
        .agg(
            episode_end.alias("episode_end"),
            F.datediff(episode_end, "episode_start").alias("episode_days"),
            F.sum(F.when(is_first_copy, F.col("admissions"))).alias("admissions"),
            F.count_distinct("hospital_id").alias("hospitals"),
            total(F.when(is_first_copy, F.col("billing"))).alias("total_billing"),
        )
    )


def transfers(facts: DataFrame) -> DataFrame:
    """Summarize transfers within a day of discharge, per sending and receiving hospital."""
    stays = facts.filter(has_known_members("patient_id", "hospital_id")).select(
        "patient_id",
        "admission_date",
        "admission_id",
        "discharge_date",
        "hospital_id",
        "billing_amount",
    )
    hospital_changed = F.col("first.hospital_id") != F.col("second.hospital_id")
    within_one_day = F.datediff(
        "second.admission_date", "first.discharge_date"
    ).between(0, 1)
    return (
        find_adjacent_pairs(
            stays,
            "patient_id",
            ["admission_date", "admission_id"],
            hospital_changed & within_one_day,
        )
        .groupBy(
            F.col("first.hospital_id").alias("from_hospital_id"),
            F.col("second.hospital_id").alias("to_hospital_id"),
        )
        .agg(
            F.count("*").alias("transfers"),
            F.count_distinct("second.patient_id").alias("patients"),
            total_or_zero("second.billing_amount").alias("receiving_billing"),
        )
    )


def latest_admissions(star: Star) -> DataFrame:
    """Return each patient's latest admission, days since the previous one, and lifetime totals."""
    visit = F.struct(
        "source_admission_id", "admission_id", "hospital_id", "medical_condition"
    )
    daily = (
        star[FACTS]
        .filter(has_known_members("patient_id"))
        .groupBy("patient_id", "admission_date")
        .agg(
            F.min(visit).dropFields("source_admission_id").alias("visit"),
            F.count("*").alias("visits"),
            F.sum("billing_amount").alias("billing"),
        )
    )
    recency_window = Window.partitionBy("patient_id").orderBy(F.desc("admission_date"))
    lifetime_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap_days = F.datediff(
        "admission_date", F.lead("admission_date").over(recency_window)
    )
    ranked = daily.select(
        "patient_id",
        F.col("visit.admission_id").alias("last_admission_id"),
        F.col("admission_date").alias("last_admission_date"),
        F.col("visit.hospital_id").alias("last_hospital_id"),
        F.col("visit.medical_condition").alias("last_condition"),
        F.when(F.col("visits") > 1, 0).otherwise(gap_days).alias("days_since_previous"),
        F.sum("visits").over(lifetime_window).alias("admissions"),
        F.sum("billing").over(lifetime_window).cast(TOTAL).alias("total_billing"),
        F.row_number().over(recency_window).alias("place"),
    )
    return (
        ranked.filter(F.col("place") == 1)
        .join(star[PATIENTS], "patient_id", "left")
        .select("patient_id", "patient_name", *ranked.columns[1:-1])
    )
