"""Entry points for feed jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardstar.feed import arrivals, audit, cleaning, profiles
from wardstar.folders import read_feed, read_star, read_table
from wardstar.schemas import FACTS, FIELDS, RAW, UPLOAD_FILES
from wardstar.sources.scratch import new_scratch_path
from wardstar.sources.store import TableStore
from wardstar.sources.tables import repartition_if_few_splits


def clean_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize null markers, whitespace, honorifics and name casing in text fields.

    Returns one row per line. Missing cells become null, while blank cells become empty strings
    and count as present.
    """
    text_cols = [field.name for field in FIELDS if field.is_text]
    return cleaning.clean_fields(
        read_feed(spark, data_dir).select("line_id", *text_cols)
    )


def parse_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's age, dates, billing amount and coordinates. Invalid text becomes null.

    Returns one row per line. Ties round away from zero, and values are not checked for
    plausibility.
    """
    columns = ["line_id", *(field.name for field in FIELDS if not field.is_text)]
    return cleaning.clean_fields(read_feed(spark, data_dir).select(columns)).select(
        columns
    )


def clean_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn each upload into typed, deduplicated admissions with a stable business key.

    Incomplete lines are dropped, and lines that differ only in age are merged using the minimum
    age. Deduplication is per upload, and rows are returned even if their upload would be rejected.
    """
    return cleaning.clean_admissions(read_feed(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incomplete lines to a rejects table and return the missing fields for each.

    The table preserves the raw values so that the lines can be corrected and resubmitted.
    """
    rejects = cleaning.incomplete_lines(read_feed(spark, data_dir))
    rejects = TableStore(spark, new_scratch_path(spark, "rejects")).publish(
        "incomplete_lines", rejects
    )
    return rejects.select("line_id", "batch_id", "missing_fields", "missing_count")


def batch_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, incomplete, age-merged and clean lines in each upload.

    Returns one row per upload. Each line is counted in the first matching category, so the four
    counts sum to the upload's line count.
    """
    return audit.count_line_outcomes(read_feed(spark, data_dir))


def trace_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each raw line to its cleaning outcome and resulting admission.

    Returns one row per line. Counts by `fate` match `batch_audit_counts`.
    """
    return audit.classify_lines(read_feed(spark, data_dir))


def resolve_age_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List admissions with conflicting ages, along with the retained age.

    Lines conflict only if they are in the same upload and match on every other field. The minimum
    age is kept.
    """
    return audit.find_age_conflicts(read_feed(spark, data_dir))


def resolve_hospital_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one coordinate pair per hospital from the feed.

    The minimum complete pair is used, so the location always occurs in the source data. The counts
    of distinct pairs and matching lines indicate how reliable it is.
    """
    return audit.summarize_hospital_coordinates(read_table(spark, data_dir, RAW))


def check_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in an upload's cleaned rows, which cause it to be rejected.

    Returns one row per upload and key, listing the fields that differ.
    """
    return audit.find_key_conflicts(read_feed(spark, data_dir))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, unparsable, blank and distinct values of each field and upload.

    A sharp change between uploads suggests that an upstream export has changed.
    """
    return profiles.column_profile(read_feed(spark, data_dir))


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count spelling variants per doctor, hospital and insurer, and look up their dimension IDs.

    Returns one row per field and match key used by the load, with the most frequent raw spelling.
    """
    return profiles.find_spelling_variants(
        read_table(spark, data_dir, RAW), read_star(spark, data_dir)
    )


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent names in the feed, such as placeholders and very large sites.

    Includes every name on at least 0.1% of a field's lines, and none on fewer than 0.05%.
    """
    return profiles.estimate_frequent_names(read_feed(spark, data_dir))


def feed_hospital_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate admissions, billing and bed days per hospital directly from the raw feed.

    No warehouse is required. Only the first version of each business key is counted, even if its
    upload would be rejected.
    """
    return arrivals.hospital_revenue(read_feed(spark, data_dir))


def reconcile_feed_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile admissions in the feed against the warehouse by month.

    Each business key is counted once, using its warehouse admission date when available. Feed-only
    billing is revenue not yet reflected in reports.
    """
    return arrivals.reconcile(
        read_feed(spark, data_dir), read_table(spark, data_dir, FACTS)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival lag and count previously received admissions for each upload.

    Returns one row per upload and lag band (days between admission and arrival). This shows how
    far back late-arriving data can change a closed period.
    """
    return arrivals.lateness(read_feed(spark, data_dir))
