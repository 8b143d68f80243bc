"""Uniqueness, foreign key and mandatory value checks. Each check returns the violating rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.dates import month_start
from wardstar.functions.keys import match_key
from wardstar.functions.measures import has_known_members, total_or_zero
from wardstar.functions.text import is_blank
from wardstar.schemas import (
    DIMENSIONS,
    FACTS,
    NAMED_DIMENSIONS,
    PATIENT_FIELDS,
    Dimension,
)
from wardstar.sources.scratch import materialize
from wardstar.sources.tables import Star


def find_duplicate_natural_keys(star: Star) -> DataFrame:
    """Return the duplicate natural keys in each table, ignoring case and trailing spaces."""
    natural_keys = {FACTS: "source_admission_id"} | {
        d: d.natural_key for d in DIMENSIONS
    }
    key_dfs = (
        star[table].select(
            F.lit(table.name).alias("table_name"),
            match_key(column).alias("key_text"),
            F.col(table.id).alias("id"),
        )
        for table, column in natural_keys.items()
    )
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("table_name", "key_text")
        .agg(
            F.count("*").alias("row_count"),
            F.min("id").alias("lowest_id"),
            F.max("id").alias("highest_id"),
        )
        .filter(F.col("row_count") > 1)
    )


def missing_ids(star: Star, dimension: Dimension) -> DataFrame:
    """Return the distinct ids that are referenced by facts but missing from the dimension."""
    referenced_ids = star[FACTS].select(dimension.id).distinct()
    return referenced_ids.join(star[dimension], dimension.id, "left_anti")


def find_orphaned_facts(star: Star) -> DataFrame:
    """Return one row per fact and foreign key that has no matching dimension row.

    Only distinct ids are joined to the dimensions. The facts are then semi-joined to the missing
    ids, which are normally few enough to avoid shuffling the fact table.
    """
    missing = (missing_ids(star, d).select(F.lit(d.id), d.id) for d in DIMENSIONS)
    join_keys = ["column_name", "missing_id"]
    missing = materialize(
        reduce(DataFrame.union, missing).toDF(*join_keys), "missing-ids"
    )
    foreign_keys = star[FACTS].unpivot(FACTS.id, [d.id for d in DIMENSIONS], *join_keys)
    return foreign_keys.join(missing, join_keys, "left_semi").select(
        *foreign_keys.columns
    )


def unknown_member_rates(facts: DataFrame) -> DataFrame:
    """Return admissions and billing that defaulted to the unknown member, per month and dimension.

    The fallback keeps every foreign key valid, so it masks a source that stops populating a field.
    """

    def build_unknown_metrics(dimension: Dimension) -> Column:
        is_unknown = ~has_known_members(dimension.id)
        return F.struct(
            F.lit(dimension.name).alias("table_name"),
            F.count("*").alias("admissions"),
            F.count_if(is_unknown).alias("unknown_admissions"),
            total_or_zero(F.when(is_unknown, F.col("billing_amount"))).alias(
                "unknown_billing"
            ),
        )

    return (
        facts.groupBy(month_start("admission_date").alias("month_start"))
        .agg(F.array(*map(build_unknown_metrics, DIMENSIONS)).alias("dimensions"))
        .select("month_start", F.inline("dimensions"))
        .withColumn("unknown_share", F.col("unknown_admissions") / F.col("admissions"))
    )


def find_missing_mandatory_values(staging: DataFrame) -> DataFrame:
    """Return one row per staged row and missing mandatory field, with the effect on the load."""
    rules = [("date_of_admission", F.isnull, "no_fact")]
    rules += [(field, F.isnull, "no_patient") for field in PATIENT_FIELDS]
    rules += [(d.staged_fields[0], is_blank, "no_member") for d in NAMED_DIMENSIONS]
    effects = staging.select(
        "source_admission_id",
        *(
            F.when(check(F.col(field)), effect).alias(field)
            for field, check, effect in rules
        ),
    )
    results = effects.unpivot("source_admission_id", None, "field_name", "effect")
    return results.filter(F.isnotnull("effect"))
