"""Transform staged rows into fact rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.keys import pack_key, unpack_key
from wardstar.functions.measures import stay_days
from wardstar.operators.joins import prefilter_by_keys, filter_new_rows
from wardstar.operators.merge import merge
from wardstar.operators.numbering import number_rows
from wardstar.schemas import DIMENSIONS, FACTS
from wardstar.sources.tables import Star
from wardstar.warehouse.members import Members
from wardstar.warehouse.tables import FACT_SORT_COLUMNS, stored_schema

# Maps staging column names to fact column names where they differ.
FACT_COLUMN_RENAMES = {"date_of_admission": "admission_date", "age": "age_at_admission"}
# Columns a sender can correct without changing an admission's business key or dimension members.
CORRECTABLE_COLUMNS = (
    "discharge_date",
    "age_at_admission",
    "medication",
    "test_results",
)
# Numeric id of a staged row, unique within one load and much smaller than the business key.
STAGED_ROW = "staged_row"


def select_dated_admissions(staged: DataFrame) -> DataFrame:
    """Return the staged rows that have an admission date, using the fact table's column names."""
    return staged.filter(F.isnotnull("date_of_admission")).withColumnsRenamed(
        FACT_COLUMN_RENAMES
    )


def with_packed_key(rows: DataFrame) -> DataFrame:
    """Pack the business key into its compact form to reduce shuffle size."""
    return rows.withColumn(
        "source_admission_id", pack_key(F.col("source_admission_id"))
    )


def with_unpacked_key(rows: DataFrame) -> DataFrame:
    """Restore the business key packed by `with_packed_key`."""
    return rows.withColumn(
        "source_admission_id", unpack_key(F.col("source_admission_id"))
    )


def filter_new_admissions(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the dated rows of one staged batch whose business key is not in `facts`."""
    return filter_new_rows(
        select_dated_admissions(staged), facts, "source_admission_id"
    )


def assign_admission_ids(
    staged: DataFrame, facts: DataFrame, max_id: int, row_count: int | None = None
) -> DataFrame:
    """Return an `admission_id` and the first `batch_id` for each new, dated business key.

    Ids are consecutive after `max_id`, ordered by batch and then key so they are deterministic.
    `row_count` is the number of staged rows, if known. If `staged` has a `STAGED_ROW` column, each
    id is returned with the `STAGED_ROW` of its source row.
    """
    key = "source_admission_id"
    passthrough_cols = [STAGED_ROW] if STAGED_ROW in staged.columns else []
    incoming = select_dated_admissions(staged).select(
        key, "batch_id", *passthrough_cols
    )
    row_count = incoming.count() if row_count is None else row_count
    existing = prefilter_by_keys(
        facts.select(key), F.col(key), incoming.select(key), row_count
    )
    key_stats = with_packed_key(
        incoming.unionByName(existing, allowMissingColumns=True)
    ).groupBy(key)
    key_stats = key_stats.agg(
        F.min("batch_id").alias("batch_id"),
        (F.count("batch_id") == F.count("*")).alias("is_new"),
        ((F.count("*") > 1) & (F.min("batch_id") == F.max("batch_id"))).alias(
            "repeats"
        ),
        *(F.min_by(name, "batch_id").alias(name) for name in passthrough_cols),
    )
    unpacked_key = unpack_key(F.col(key))
    duplicate_key_error = F.raise_error(
        F.concat(F.lit("a staged batch repeats the business key "), unpacked_key)
    )
    first_batch = F.when(F.col("repeats"), duplicate_key_error).otherwise(
        F.col("batch_id")
    )
    new_keys = key_stats.filter("is_new").select(
        key, first_batch.alias("batch_id"), *passthrough_cols
    )
    return with_unpacked_key(
        number_rows(new_keys, ["batch_id", unpacked_key], FACTS.id, after=max_id)
    )


def build_new_facts(
    staged: DataFrame, admission_ids: DataFrame, members: Members
) -> DataFrame:
    """Build facts for the staged rows that have a business key and an assigned id.

    To reduce shuffle size, names are first resolved to ids for broadcastable dimensions and the
    business key is packed. With a `STAGED_ROW` column, full rows are shuffled only once, because
    large dimensions are joined to just that row id and the lookup keys.
    """
    small_dims = members.small_dimensions
    large_dims = [dimension for dimension in DIMENSIONS if dimension not in small_dims]
    keyed_rows = members.with_keys(staged.filter(F.isnotnull("source_admission_id")))
    rows = with_packed_key(members.with_ids(keyed_rows, small_dims))
    if STAGED_ROW in admission_ids.columns:
        rows = rows.join(admission_ids.select(STAGED_ROW, FACTS.id), STAGED_ROW)
        if large_dims:
            member_ids = members.with_ids(keyed_rows, large_dims).select(
                STAGED_ROW, *(d.id for d in large_dims)
            )
            rows = rows.join(member_ids, STAGED_ROW)
    else:
        rows = rows.join(
            with_packed_key(admission_ids), ["source_admission_id", "batch_id"]
        )
        rows = members.with_ids(rows, large_dims)
    facts = with_unpacked_key(rows).withColumnsRenamed(FACT_COLUMN_RENAMES)
    facts = facts.withColumn("length_of_stay", stay_days())
    return facts.select(*stored_schema(FACTS).fieldNames()).sortWithinPartitions(
        *FACT_SORT_COLUMNS
    )


def with_members(facts: DataFrame, star: Star) -> DataFrame:
    """Left join the facts to all four dimensions. Attributes are null for unmatched ids.

    Joining a large dimension shuffles the facts, so the business key is packed during the joins.
    """
    facts = with_packed_key(facts)
    for dimension in DIMENSIONS:
        facts = facts.join(
            star[dimension].select(*dimension.columns), dimension.id, "left"
        )
    return with_unpacked_key(facts)


def apply_corrections(admissions: DataFrame, staged: DataFrame) -> DataFrame:
    """Upsert a staged batch into `admissions`, overwriting `CORRECTABLE_COLUMNS` on a match.

    This is an alternative to the standard load, which keeps the first version of each key.
    """
    source = select_dated_admissions(staged).select(
        *(c for c in admissions.columns if c != FACTS.id)
    )
    return merge(
        admissions, source, "source_admission_id", CORRECTABLE_COLUMNS, FACTS.id
    )
