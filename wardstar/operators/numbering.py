"""Consecutive, deterministic row numbering for DataFrames of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.tuning import array_literal
from wardstar.sources.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add `output_col` with consecutive row numbers in `order_by` order, starting at `after + 1`.

    Equivalent to a global `row_number` without moving all rows to one task: the rows are
    range-partitioned, sorted and materialized, then each partition is offset by the row count of
    the preceding ones. Only one count per partition is collected. If `order_by` has no ties, the
    numbers do not depend on the input partitioning.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_slot": F.monotonically_increasing_id(),
    }
    indexed = materialize(df.orderBy(*order_by).withColumns(position_cols), "numbered")
    # The first partition always writes a file and its ids start at 0, so one file needs no offset.
    offset = _range_offset(indexed) if len(indexed.inputFiles()) > 1 else 0
    return indexed.withColumn(output_col, F.col("_slot") + offset + (after + 1)).drop(
        *position_cols
    )


def number_within_groups(
    df: DataFrame, key: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add `output_col`, a `row_number` per non-null `key`, spreading large groups across tasks."""
    numbered = number_rows(df, [key, *order_by], output_col)
    starts = materialize(
        numbered.groupBy(key).agg(F.min(output_col).alias("_start")), "group-starts"
    )
    row_number = F.col(output_col) - F.col("_start") + 1
    return (
        numbered.join(starts, key)
        .withColumn(output_col, row_number)
        .select(*numbered.columns)
    )


def highest_id(df: DataFrame, id_col: str) -> int:
    """Return the highest existing id, or 0 if none is positive. New ids start above this value."""
    return df.agg(F.greatest(F.max(id_col), F.lit(0))).first()[0]


def _range_offset(indexed: DataFrame) -> Column:
    """Return the per-partition offset that converts `_slot` to a zero-based global row index."""
    partition_stats = sorted(
        indexed.groupBy("_range").agg(F.min("_slot"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1)
    rows_before = 0
    for partition_id, first_slot, row_count in partition_stats:
        offsets[partition_id] = rows_before - first_slot
        rows_before += row_count
    return F.get(array_literal(offsets, "array<long>"), "_range")
