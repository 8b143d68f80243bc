"""Admission reports computed directly from the raw feed, without loading it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.feed.cleaning import clean_complete_lines
from wardstar.functions.dates import length_of_stay, month_start
from wardstar.functions.keys import admission_key, hospital_key
from wardstar.functions.measures import total, total_or_zero


def hospital_revenue(lines: DataFrame) -> DataFrame:
    """Total admissions, billing and bed days per hospital, using each admission's first version."""
    version = F.struct(
        "batch_id",
        length_of_stay("date_of_admission", "discharge_date").alias("stay_days"),
        "billing_amount",
        hospital_key(F.col("hospital")).alias("hospital_key"),
    )
    first_versions = (
        clean_complete_lines(lines)
        .groupBy(F.unhex(admission_key()))
        .agg(F.min(version).alias("version"))
        .select("version.*")
    )
    return first_versions.groupBy("hospital_key").agg(
        F.count("*").alias("admissions"),
        total("billing_amount").alias("total_billing"),
        F.sum("stay_days").alias("stay_days"),
    )


def reconcile(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Count admissions per month found in the feed only, the warehouse only, or both."""
    feed_admissions = clean_complete_lines(lines).select(
        admission_key().alias("source_admission_id"),
        "date_of_admission",
        "billing_amount",
    )
    warehouse_admissions = facts.select(
        "source_admission_id", "admission_id", "admission_date"
    )
    admissions_by_key = (
        feed_admissions.unionByName(warehouse_admissions, allowMissingColumns=True)
        .groupBy("source_admission_id")
        .agg(
            F.min("date_of_admission").alias("sent_date"),
            F.min("billing_amount").alias("billing_amount"),
            F.min_by("admission_date", "admission_id").alias("stored_date"),
        )
    )
    in_feed = F.isnotnull("sent_date")
    in_warehouse = F.isnotnull("stored_date")
    month = month_start(F.coalesce("stored_date", "sent_date")).alias("month_start")
    return admissions_by_key.groupBy(month).agg(
        F.count_if(in_feed & in_warehouse).alias("in_both"),
        F.count_if(~in_warehouse).alias("feed_only"),
        F.count_if(~in_feed).alias("stored_only"),
        total_or_zero(F.when(~in_warehouse, F.col("billing_amount"))).alias(
            "feed_only_billing"
        ),
    )


def lateness(lines: DataFrame) -> DataFrame:
    """Count total and previously received admissions per batch and arrival lag band."""
    batch_admissions = (
        clean_complete_lines(lines)
        .select(F.unhex(admission_key()).alias("key"), "date_of_admission", "batch_id")
        .distinct()
    )
    # After deduplication, each key has at most one row per batch.
    is_repeat = F.row_number().over(Window.partitionBy("key").orderBy("batch_id")) > 1
    daily_counts = (
        batch_admissions.withColumn("is_repeat", is_repeat)
        .groupBy("batch_id", "date_of_admission")
        .agg(F.count("*").alias("sent"), F.count_if("is_repeat").alias("repeats"))
    )
    arrival_dates = lines.groupBy("batch_id").agg(
        F.min("received_at").cast("date").alias("arrived")
    )

    lag_days = F.datediff("arrived", "date_of_admission")
    lag_band = (
        F.when(lag_days < 0, "future")
        .when(lag_days <= 30, "0-30")
        .when(lag_days <= 180, "31-180")
        .when(lag_days <= 365, "181-365")
        .otherwise("over 365")
    )
    return (
        daily_counts.join(arrival_dates, "batch_id")
        .groupBy("batch_id", lag_band.alias("lag_band"))
        .agg(
            F.sum("sent").alias("admissions"),
            F.sum("repeats").alias("sent_before"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )
