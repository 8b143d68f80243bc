"""Transform raw text lines into typed, deduplicated admissions with a business key."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions import dates, numbers, text
from wardstar.functions.keys import admission_key, admission_key_text
from wardstar.functions.tuning import isolate_codegen
from wardstar.operators.filters import filter_without_pushdown
from wardstar.operators.joins import split_duplicate_candidates
from wardstar.schemas import FIELDS_BY_NAME, FIELD_NAMES, FIELDS, STAGING, FieldKind
from wardstar.sources.scratch import materialize, materialize_with_count
from wardstar.sources.tables import COMPACT_WRITE_OPTIONS

# Lines that match on these fields are the same admission. All are non-null in a complete line.
ADMISSION_FIELDS = tuple(name for name in FIELD_NAMES if name != "age")


def _trim_money(cell: Column) -> Column:
    return text.strip_white_space(numbers.strip_currency(cell))


# Each cell is trimmed, normalized and converted. Each step is a separate projection, so the
# next step can reference its result repeatedly without recomputing it.
_TRIMMERS = {
    FieldKind.LABEL: text.clean_text,
    FieldKind.PERSON: text.clean_text,
    FieldKind.AGE: text.strip_white_space,
    FieldKind.MONEY: _trim_money,
    FieldKind.COORDINATE: text.strip_white_space,
    FieldKind.DAY: text.strip_white_space,
}
_NORMALIZERS = {
    FieldKind.PERSON: text.strip_honorific,
    FieldKind.AGE: numbers.number_text,
    FieldKind.MONEY: numbers.number_text,
    FieldKind.COORDINATE: numbers.number_text,
}
_CONVERTERS = {
    FieldKind.PERSON: text.title_case,
    FieldKind.AGE: numbers.to_age,
    FieldKind.MONEY: numbers.to_amount,
    FieldKind.COORDINATE: numbers.to_degrees,
    FieldKind.DAY: dates.parse_short_date,
}


def clean_fields(lines: DataFrame) -> DataFrame:
    """Clean and cast any of the 17 fields present in `lines`. Rows are processed independently.

    Each numeric field also gets a `<field>_is_number` flag, which distinguishes numeric overflow
    from non-numeric text.
    """
    input_cols = set(lines.columns)
    fields = [field for field in FIELDS if field.name in input_cols]
    trim_exprs, normalize_exprs, convert_exprs = (
        {
            f.name: _cached_cleaning_expr(step[f.kind], f.name)
            for f in fields
            if f.kind in step
        }
        for step in (_TRIMMERS, _NORMALIZERS, _CONVERTERS)
    )
    numeric_flags = {
        f"{f.name}_is_number": F.isnotnull(f.name) for f in fields if f.is_number
    }
    return (
        lines.withColumns(trim_exprs)
        .withColumns(normalize_exprs)
        .withColumns(convert_exprs | numeric_flags)
    )


@cache
def _cached_cleaning_expr(
    clean_fn: Callable[[Column], Column], col_name: str
) -> Column:
    """Build a cleaning expression, cached because each one takes hundreds of JVM calls."""
    return isolate_codegen(clean_fn(F.col(col_name)))


def count_cells(
    lines: DataFrame, fields: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the `count` and cleaned string `value` for each `field_name` and distinct raw `cell`.

    Most values repeat, so aggregating first leaves far fewer to clean.
    """
    cells = lines.unpivot(list(within), list(fields), "field_name", "cell")
    cell_counts = cells.groupBy(*cells.columns).count()
    fields_by_kind = defaultdict(list)
    for name in fields:
        fields_by_kind[FIELDS_BY_NAME[name].kind].append(name)
    # Fields of the same kind are cleaned in one shared column, named after the first field.
    kind_columns = {
        names[0]: F.when(F.col("field_name").isin(names), F.col("cell"))
        for names in fields_by_kind.values()
    }
    value = F.coalesce(*(F.col(name).cast("string") for name in kind_columns))
    return clean_fields(cell_counts.withColumns(kind_columns)).select(
        *cell_counts.columns, value.alias("value")
    )


@cache
def missing_count() -> Column:
    """Count the null required fields in a cleaned line. Empty strings do not count as missing."""
    return sum(F.isnull(name).cast("int") for name in ADMISSION_FIELDS)


def clean_complete_lines(lines: DataFrame) -> DataFrame:
    """Clean raw lines and drop those with a null in any field other than age."""
    return filter_without_pushdown(clean_fields(lines), missing_count() == 0)


def incomplete_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that `clean_complete_lines` drops, listing their missing fields."""
    cleaned = clean_fields(lines.withColumn("line", F.struct(*lines.columns)))
    missing_fields = text.concat_matching_names(
        {name: F.isnull(name) for name in ADMISSION_FIELDS}
    )
    return filter_without_pushdown(cleaned, missing_count() > 0).select(
        "line.*",
        missing_fields.alias("missing_fields"),
        missing_count().alias("missing_count"),
    )


def merge_lines(
    cleaned: DataFrame, within: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Deduplicate cleaned lines on all fields except age, and add the business key.

    The minimum age is kept. Partial aggregation collapses duplicates before the shuffle, so
    heavily duplicated input is cheap to process.
    """
    return (
        cleaned.groupBy(*within, *ADMISSION_FIELDS)
        .agg(F.min("age").alias("lowest_age"), *agg_exprs)
        .withColumnRenamed("lowest_age", "age")
        .withColumn("source_admission_id", admission_key())
    )


def materialize_merged(
    cleaned: DataFrame,
    batch_cols: Sequence[str],
    within: Sequence[str],
    **aggregations: Callable[[str], Column],
) -> tuple[DataFrame, DataFrame]:
    """Materialize `merge_lines` output as (rows with keys known unique per batch, other rows).

    Most lines have no duplicates, so only duplicate candidates are shuffled. `aggregations` maps
    columns of `cleaned` to aggregate functions, which must return a single input value unchanged.
    The business key dominates row size, so it is derived on read instead of stored.
    """
    lines = cleaned.select(*batch_cols, *within, *FIELD_NAMES, *aggregations)
    lines, row_count = materialize_with_count(
        lines, "cleaned-lines", COMPACT_WRITE_OPTIONS
    )
    unique_lines, duplicate_candidates = split_duplicate_candidates(
        lines, [*batch_cols, admission_key_text()], row_count
    )
    agg_exprs = (agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    merged_lines = merge_lines(duplicate_candidates, [*batch_cols, *within], *agg_exprs)
    merged_lines = materialize(
        merged_lines.drop("source_admission_id"), "merged-lines", COMPACT_WRITE_OPTIONS
    )
    key_exprs = {"source_admission_id": admission_key()}
    return unique_lines.withColumns(key_exprs), merged_lines.withColumns(key_exprs)


def clean_admissions(lines: DataFrame) -> DataFrame:
    """Return admissions in the staging schema, deduplicated only within each batch."""
    return merge_lines(clean_complete_lines(lines), ["batch_id"]).select(
        "batch_id", *STAGING.columns
    )
