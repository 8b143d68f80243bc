"""Lenient load that keeps incomplete lines and quarantines bad rows instead of failing a batch."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardstar.feed.cleaning import clean_fields, materialize_merged
from wardstar.feed.widths import is_too_wide, may_be_too_wide, too_wide_fields
from wardstar.functions.keys import admission_key_text
from wardstar.operators.filters import filter_without_pushdown
from wardstar.operators.joins import broadcast_if_small, repeated_keys
from wardstar.schemas import ID, LOADED_ROWS, RAW, STAGING, TEXT, Table, struct_of
from wardstar.sources.scratch import materialize
from wardstar.sources.tables import COMPACT_WRITE_OPTIONS
from wardstar.warehouse.loading import write_together
from wardstar.warehouse.tables import create_warehouse

QUARANTINED_LINES = Table(
    "quarantined_lines", StructType([*RAW.schema, *struct_of(reason=TEXT, fields=TEXT)])
)
QUARANTINED_ROWS = Table(
    "quarantined_rows",
    StructType([*STAGING.schema, *struct_of(batch_id=ID, reason=TEXT)]),
)

_KEY_IN_BATCH = ["batch_id", "source_admission_id"]
# Broadcast size of one business key, measured in numeric keys.
_KEYS_PER_CONFLICT = 8


def load_leniently(lines: DataFrame, warehouse_path: str) -> DataFrame:
    """Load raw lines in `batch_id` order and return load metrics for each batch.

    Lines with an oversized value are written unchanged to `QUARANTINED_LINES`. All cleaned rows
    that share a business key within a batch are written to `QUARANTINED_ROWS`. Both tables are
    committed with the load.
    """
    warehouse = create_warehouse(lines.sparkSession, warehouse_path)
    cleaned = clean_fields(lines).withColumn("is_wide", is_too_wide())
    cleaned = cleaned.withColumn("lines", F.lit(1))
    unique_rows, candidates = materialize_merged(
        cleaned, ["batch_id"], ["is_wide"], lines=F.sum
    )
    merged = candidates.unionByName(unique_rows)
    conflicts = _find_key_conflicts(_select_rows_within_width(candidates)).withColumn(
        "reason", F.lit("key_conflict")
    )

    conflict_keys = conflicts.select(*_KEY_IN_BATCH)
    conflict_keys = broadcast_if_small(
        conflict_keys, conflict_keys.count() * _KEYS_PER_CONFLICT
    )
    staged = _select_rows_within_width(merged).join(
        conflict_keys, _KEY_IN_BATCH, "left_anti"
    )
    load = write_together(warehouse, staged, own_keys=True)
    load.write(QUARANTINED_LINES, _find_too_wide_lines(lines))
    load.write(QUARANTINED_ROWS, conflicts.to(QUARANTINED_ROWS.schema))
    load.commit()

    is_dated = F.isnotnull("date_of_admission").alias("is_dated")
    metric_inputs = [
        merged.select("batch_id", "is_wide", "lines"),
        conflicts.select("batch_id", "reason"),
        load.added(LOADED_ROWS).select("batch_id", is_dated),
    ]
    metric_inputs = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_inputs
    )
    batch_metrics = metric_inputs.groupBy("batch_id").agg(
        F.sum("lines").alias("lines_read"),
        F.sum(F.when(F.col("is_wide"), F.col("lines")).otherwise(0)).alias(
            "wide_lines"
        ),
        F.count("reason").alias("conflict_rows"),
        F.count("is_dated").alias("staged"),
        F.count_if(~F.col("is_dated")).alias("undated"),
    )
    skipped = F.col("staged") - F.col("undated") - F.col("inserted")
    return load.with_counts(batch_metrics).withColumn("skipped", skipped)


def _select_rows_within_width(merged: DataFrame) -> DataFrame:
    return merged.filter(~F.col("is_wide")).select("batch_id", *STAGING.columns)


def _find_key_conflicts(df: DataFrame) -> DataFrame:
    """Return the rows that share a business key within their batch.

    For most rows, only a short hash is shuffled. Full keys are compared only for duplicate hashes.
    """
    hashed = df.withColumn("hash", F.xxhash64("batch_id", admission_key_text()))
    hashes = repeated_keys(hashed, ["hash"])
    candidates = hashed.join(
        broadcast_if_small(hashes, hashes.count()), "hash", "left_semi"
    )
    candidates = materialize(
        candidates.drop("hash"), "suspect-rows", COMPACT_WRITE_OPTIONS
    )
    duplicate_keys = repeated_keys(candidates, _KEY_IN_BATCH)
    conflicts = candidates.join(duplicate_keys, _KEY_IN_BATCH, "left_semi")
    return materialize(conflicts, "conflicting-rows", COMPACT_WRITE_OPTIONS)


def _find_too_wide_lines(lines: DataFrame) -> DataFrame:
    candidates = lines.filter(may_be_too_wide()).withColumn(
        "line", F.struct(*RAW.columns)
    )
    return filter_without_pushdown(clean_fields(candidates), is_too_wide()).select(
        "line.*", F.lit("too_wide").alias("reason"), too_wide_fields().alias("fields")
    )
