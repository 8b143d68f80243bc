"""Pair each row with its predecessor, even in groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def find_adjacent_pairs(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    condition: Column,
    chunk_bits: int = 12,
) -> DataFrame:
    """Return consecutive rows per `key` that satisfy `condition`, as structs `first` and `second`.

    `order_by` must have no ties within a key. The result is equivalent to `lag` over a window
    partitioned by key, but the sorted rows are split into chunks of `2 ** chunk_bits` regardless
    of key. Only the first and last row of each chunk share a per-key window, which finds the pairs
    that cross chunk boundaries.
    """
    sort_cols = [f"second.{name}" for name in order_by]
    indexed = df.orderBy(key, *order_by).select(
        F.struct(*df.columns).alias("second"),
        F.monotonically_increasing_id().alias("slot"),
    )
    chunk = Window.partitionBy(F.shiftright("slot", chunk_bits)).orderBy("slot")
    paired = indexed.withColumns(
        {"first": F.lag("second").over(chunk), "next_slot": F.lead("slot").over(chunk)}
    )

    is_match = (F.col(f"first.{key}") == F.col(f"second.{key}")) & condition
    is_boundary = F.isnull("first") | F.isnull("next_slot")
    # Interior rows are already paired, so a unique salt gives each its own window partition.
    interior_salt = F.when(~is_boundary, F.col("slot"))
    boundary_window = Window.partitionBy(f"second.{key}", interior_salt).orderBy(
        *sort_cols
    )
    return (
        paired.filter(is_boundary | is_match)
        .select(
            F.coalesce("first", F.lag("second").over(boundary_window)).alias("first"),
            "second",
        )
        .filter(is_match)
    )
