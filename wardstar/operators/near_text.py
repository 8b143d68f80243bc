"""Fuzzy matching of strings at edit distance 1, without pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.sources.scratch import materialize


def find_one_edit_groups(
    df: DataFrame, node_col: str, text_col: str, blocking_keys: Sequence[str] = ()
) -> DataFrame:
    """Group rows with equal `blocking_keys` whose strings all differ by one code point.

    Strings must be unique within `blocking_keys`. The result has one row per node and group, and
    any two strings one insertion, deletion or substitution apart share a group. A group is
    identified by `hub`, one of its nodes, and `cut`, the edit position. Its size is at most the
    alphabet size plus one.

    Deletion variants are generated by removing each code point in turn. Strings with the same
    variant at the same position form a group, along with the string equal to that variant. Only
    variant hashes are shuffled; the few matches are then compared as strings, so the result is
    exact.
    """
    position = F.col("cut")
    # Spark's size estimates ignore explode, so materialize to avoid an oversized broadcast.
    candidates = materialize(
        _find_shared_deletions(df, node_col, text_col, blocking_keys), "shared-cuts"
    ).join(df, node_col)

    variant_window = Window.partitionBy(*blocking_keys, "shortened").orderBy(position)
    position_window = variant_window.rangeBetween(Window.currentRow, Window.currentRow)
    grouped = candidates.withColumn("shortened", _deletion_variant(text_col)).select(
        node_col,
        position,
        F.min(node_col).over(position_window).alias("hub"),
        F.max(node_col).over(position_window).alias("last"),
        F.min(F.when(position == 0, F.col(node_col)))
        .over(variant_window)
        .alias("uncut"),
    )
    has_match = (F.col("hub") < F.col("last")) | F.isnotnull("uncut")
    # Emit the string equal to the variant only from the hub's row, so it appears once per group.
    members = F.array(node_col, F.when(F.col(node_col) == F.col("hub"), F.col("uncut")))
    return (
        grouped.filter((position > 0) & has_match)
        .select(F.explode(members).alias(node_col), "hub", position)
        .filter(F.isnotnull(node_col))
    )


def _deletion_variant(text_col: str) -> Column:
    """Delete the code point at 1-based position `cut`. Position 0 leaves the string unchanged."""
    return F.when(F.col("cut") == 0, F.col(text_col)).otherwise(
        F.overlay(text_col, F.lit(""), "cut", 1)
    )


def _find_shared_deletions(
    df: DataFrame, node_col: str, text_col: str, blocking_keys: Sequence[str]
) -> DataFrame:
    """Return each node and `cut` whose deletion variant has the same hash as another node's."""
    hashed = df.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), F.length(text_col)))
    ).select(
        node_col,
        "cut",
        F.xxhash64(*blocking_keys, _deletion_variant(text_col)).alias("hash"),
    )
    hash_window = Window.partitionBy("hash")
    is_shared = F.min(node_col).over(hash_window) < F.max(node_col).over(hash_window)
    return (
        hashed.withColumn("is_shared", is_shared)
        .filter("is_shared")
        .select(node_col, "cut")
    )
