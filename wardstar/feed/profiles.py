"""Profile the feed's values and names to detect data quality issues in upstream exports."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.feed.cleaning import count_cells
from wardstar.functions.keys import match_key
from wardstar.functions.measures import zero_if_null
from wardstar.functions.text import clean_text, is_missing, strip_honorific
from wardstar.schemas import FIELDS_BY_NAME, FIELD_NAMES, NAMED_DIMENSIONS, FieldKind
from wardstar.sources.tables import Star

NAME_FIELDS = ("patient_name", "doctor", "hospital", "insurance_provider")

# At this sketch size, the count error is at most 3.5 / 16,384 of the lines, about 0.02%.
_MAX_TRACKED_NAMES = 10_000
_SKETCH_MERGE_GROUPS = 64


def column_profile(lines: DataFrame) -> DataFrame:
    """Count missing, unparsable, blank, valid and distinct values per batch and field."""
    value = F.col("value")
    cell_status = (
        F.when(is_missing(F.col("cell")), "missing")
        .when(value.isNull(), "unparsable")
        .when(value == "", "blank")
        .otherwise("valid")
    )
    status_counts = (
        F.sum(F.when(F.col("verdict") == status, F.col("count")).otherwise(0)).alias(
            f"{status}_cells"
        )
        for status in ("missing", "unparsable", "blank", "valid")
    )
    return (
        count_cells(lines, FIELD_NAMES, within=["batch_id"])
        .withColumn("verdict", cell_status)
        .groupBy("batch_id", "field_name")
        .agg(
            *status_counts,
            F.count_distinct(F.when(value != "", value)).alias("distinct_values"),
            F.max(zero_if_null(F.length("cell"))).alias("max_length"),
        )
    )


def find_spelling_variants(lines: DataFrame, star: Star) -> DataFrame:
    """Summarize raw doctor, hospital and insurer spellings that map to one dimension member."""
    members = reduce(
        DataFrame.union,
        (
            star[dimension].select(
                F.lit(dimension.staged_fields[0]).alias("field_name"),
                match_key(dimension.natural_key).alias("match_key"),
                F.col(dimension.id).alias("member_id"),
            )
            for dimension in NAMED_DIMENSIONS
        ),
    )
    spellings = count_cells(lines, [d.staged_fields[0] for d in NAMED_DIMENSIONS])
    spellings = spellings.withColumn("match_key", F.lower("value"))
    frequency_sort_key = F.when(F.isnotnull("count"), F.struct(-F.col("count"), "cell"))
    return (
        spellings.unionByName(members, allowMissingColumns=True)
        .groupBy("field_name", "match_key")
        .agg(
            F.sum(F.when(F.col("match_key") != "", F.col("count"))).alias("line_count"),
            F.count("cell").alias("spellings"),
            F.min_by("cell", frequency_sort_key).alias("commonest_spelling"),
            F.min("member_id").alias("member_id"),
        )
        .filter(F.isnotnull("line_count"))
    )


def estimate_frequent_names(
    lines: DataFrame, min_support: float = 0.00075
) -> DataFrame:
    """Return names and estimated counts that reach a `min_support` fraction of a field's lines.

    The count error is at most 0.022% of the field's lines, so the default includes every name at
    or above 0.1% and none below 0.05%. Only fixed-size sketches are shuffled, and they are merged
    in two stages so that no single task receives a sketch from every scan task.
    """

    def normalize_name(field: str) -> Column:
        name = clean_text(F.col(field))
        return F.lower(
            strip_honorific(name)
            if FIELDS_BY_NAME[field].kind is FieldKind.PERSON
            else name
        )

    max_tracked = F.lit(_MAX_TRACKED_NAMES)
    sketches = (
        lines.select(*(normalize_name(field).alias(field) for field in NAME_FIELDS))
        .withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .unpivot("merger", list(NAME_FIELDS), "field_name", "name")
        .filter(F.isnotnull("name"))
        .groupBy("field_name", "merger")
        .agg(
            F.count("*").alias("field_lines"),
            F.call_function(
                "approx_top_k_accumulate", F.col("name"), max_tracked
            ).alias("sketch"),
        )
        .groupBy("field_name")
        .agg(
            F.sum("field_lines").alias("field_lines"),
            F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
                "sketch"
            ),
        )
    )
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), max_tracked)
    return (
        sketches.select("*", F.inline(estimates).alias("match_key", "approx_lines"))
        .filter(F.col("approx_lines") >= min_support * F.col("field_lines"))
        .select("field_name", "match_key", "field_lines", "approx_lines")
    )
