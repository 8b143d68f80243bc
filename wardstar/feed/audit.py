"""Audit reports for feed cleaning that make every dropped or merged line traceable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.feed.cleaning import (
    ADMISSION_FIELDS,
    clean_admissions,
    clean_fields,
    missing_count,
)
from wardstar.functions.keys import admission_key
from wardstar.functions.measures import coordinate_pair, zero_if_null
from wardstar.functions.text import concat_matching_names
from wardstar.operators.filters import filter_without_pushdown
from wardstar.operators.joins import repeated_keys
from wardstar.schemas import COORDINATE_FIELDS, FIELD_NAMES
from wardstar.sources.scratch import materialize

# Replaces null ages in join and sort keys.
_NULL_AGE_SENTINEL = 2**31


def count_line_outcomes(lines: DataFrame) -> DataFrame:
    """Count duplicate, incomplete, age-merged and clean lines per batch."""
    group_cols = ["batch_id", "admission", "is_complete"]
    admission_counts = (
        _hash_lines(lines)
        .groupBy(*group_cols, "age")
        .count()
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("lines"), F.count("*").alias("versions"))
    )
    version_count = F.col("versions")
    is_complete = F.col("is_complete")
    return admission_counts.groupBy("batch_id").agg(
        F.sum("lines").alias("lines_read"),
        F.sum(F.col("lines") - version_count).alias("duplicates"),
        F.sum(F.when(is_complete, 0).otherwise(version_count)).alias("incomplete"),
        F.sum(F.when(is_complete, version_count - 1).otherwise(0)).alias("age_merged"),
        F.count_if(is_complete).alias("clean_rows"),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Label each raw line with its cleaning outcome to provide row-level lineage for admissions.

    `fate` is the first match among `duplicate` (equal to an earlier line in the batch after
    cleaning), `incomplete`, `age_merged` (merged into a line with a lower age) and `kept`. Complete
    lines also get their business key and the ID of the surviving line, `kept_line_id`.
    """
    age_key = F.coalesce(F.col("age").cast("long"), F.lit(_NULL_AGE_SENTINEL))
    hashed_lines = materialize(
        _hash_lines(lines).withColumn("age", age_key), "line-digests"
    )
    versions = hashed_lines.groupBy("admission", "age").agg(
        F.min("line_id").alias("first_line_id"), F.count("*").alias("copies")
    )
    versions = materialize(versions, "line-versions")
    duplicate_versions = versions.filter(F.col("copies") > 1)
    merged_admissions = (
        versions.groupBy("admission")
        .agg(
            F.min_by("first_line_id", "age").alias("kept_line_id"),
            F.sum("copies").alias("lines"),
        )
        .filter(F.col("lines") > 1)
    )

    line_id = F.col("line_id")
    is_complete = F.col("is_complete")
    outcome = (
        F.when(line_id != F.col("first_line_id"), "duplicate")
        .when(~is_complete, "incomplete")
        .when(line_id != F.col("kept_line_id"), "age_merged")
        .otherwise("kept")
    )
    return (
        hashed_lines.join(duplicate_versions, ["admission", "age"], "left")
        .join(materialize(merged_admissions, "merged-lines"), "admission", "left")
        .select(
            "line_id",
            "batch_id",
            outcome.alias("fate"),
            F.when(is_complete, F.coalesce("kept_line_id", line_id)).alias(
                "kept_line_id"
            ),
            _hex_key(),
        )
    )


def find_age_conflicts(lines: DataFrame) -> DataFrame:
    """Return admissions with conflicting ages within a batch, along with the retained age."""
    conflicts = (
        _hash_lines(lines)
        .groupBy("batch_id", "admission", "key")
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.min("age").alias("kept_age"),
            F.max("age").alias("highest_age"),
            F.count_distinct(F.when(F.col("is_complete"), F.col("age"))).alias(
                "distinct_ages"
            ),
            F.count("*").alias("line_count"),
        )
        .filter(F.col("distinct_ages") > 1)
    )
    return conflicts.select(
        "first_line_id",
        "batch_id",
        _hex_key(),
        "kept_age",
        "highest_age",
        "distinct_ages",
        "line_count",
    )


def find_key_conflicts(lines: DataFrame) -> DataFrame:
    """Return duplicate business keys in each cleaned batch and the fields that differ."""
    key_cols = ["batch_id", "source_admission_id"]
    admissions = materialize(clean_admissions(lines), "clean-rows")
    conflict_flags = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in FIELD_NAMES
    }
    return (
        admissions.join(repeated_keys(admissions, key_cols), key_cols, "left_semi")
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("row_count"),
            concat_matching_names(conflict_flags).alias("differing_fields"),
        )
    )


def summarize_hospital_coordinates(lines: DataFrame) -> DataFrame:
    """Return each hospital's minimum coordinate pair and number of distinct pairs in the feed."""
    cleaned = clean_fields(lines.groupBy("hospital", *COORDINATE_FIELDS).count())
    pair_counts = (
        filter_without_pushdown(cleaned, F.col("hospital") != "")
        .groupBy(
            F.lower("hospital").alias("hospital_key"), coordinate_pair().alias("pair")
        )
        .agg(F.sum("count").alias("lines"))
    )
    return pair_counts.groupBy("hospital_key").agg(
        F.sum("lines").alias("line_count"),
        F.count("pair").alias("distinct_pairs"),
        *(F.min("pair")[name].alias(name) for name in COORDINATE_FIELDS),
        zero_if_null(F.min_by("lines", "pair")).alias("agreeing_lines"),
    )


def _hash_lines(lines: DataFrame) -> DataFrame:
    """Clean and hash each line, keeping only the audit columns to reduce shuffle size.

    `admission` is the SHA-256 of the batch ID and all fields except age. `key` is the binary
    business key, populated only when `is_complete` is true.
    """
    admission_json = F.to_json(F.struct("batch_id", *ADMISSION_FIELDS))
    is_complete = F.col("is_complete")
    return (
        clean_fields(lines)
        .withColumn("is_complete", missing_count() == 0)
        .select(
            "line_id",
            "batch_id",
            "age",
            is_complete,
            F.unhex(F.sha2(admission_json, 256)).alias("admission"),
            F.when(is_complete, F.unhex(admission_key())).alias("key"),
        )
    )


def _hex_key() -> Column:
    return F.lower(F.hex("key")).alias("source_admission_id")
