"""Exact per-group quantiles computed from histograms, without sorting a group in a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.measures import any_of
from wardstar.sources.scratch import materialize


def with_running_count(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative count (`reached`) and `group_size` to a `count` per group and value."""
    group_window = Window.partitionBy(*group_cols).orderBy(value_col)
    running = group_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "reached": F.sum("count").over(running),
            "group_size": F.sum("count").over(unbounded),
        }
    )


def reaches_quantile(quantile: Fraction, row_count: Column | None = None) -> Column:
    """Check whether `row_count` (default: `reached`) is at least `quantile` of the group size."""
    row_count = F.col("reached") if row_count is None else row_count
    return row_count * quantile.denominator >= F.col("group_size") * quantile.numerator


def exact_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    quantiles: Mapping[str, Fraction],
    bucket_width: int,
) -> DataFrame:
    """Compute exact discrete quantiles of a non-null `value_col` per non-null `group_col`.

    Each result is the smallest value whose cumulative share of the group reaches the quantile.
    The first pass counts values per bucket and finds the bucket containing each quantile. The
    second counts each distinct value in those buckets only. Window partitions are bounded by the
    number of buckets or the number of possible values in one bucket.
    """
    bucket = F.floor(F.col(value_col).cast("double") / bucket_width)
    bucketed = df.select(group_col, value_col, bucket.alias("bucket"))
    buckets = with_running_count(
        bucketed.groupBy(group_col, "bucket").count(), [group_col], "bucket"
    )
    rows_before = F.col("reached") - F.col("count")
    contains_quantile = any_of(
        reaches_quantile(q) & ~reaches_quantile(q, rows_before)
        for q in quantiles.values()
    )
    target_buckets = buckets.filter(contains_quantile).select(
        group_col,
        "bucket",
        rows_before.alias("before"),
        F.col("group_size").alias("whole_group"),
    )

    candidates = bucketed.join(
        materialize(target_buckets, "quantile-buckets"), [group_col, "bucket"]
    )
    histogram = candidates.groupBy(*target_buckets.columns, value_col).count()
    ranked = with_running_count(
        histogram, [group_col, "bucket"], value_col
    ).withColumns(
        {
            "reached": F.col("before") + F.col("reached"),
            "group_size": F.col("whole_group"),
        }
    )
    return ranked.groupBy(group_col).agg(
        *(
            F.min(F.when(reaches_quantile(q), F.col(value_col))).alias(name)
            for name, q in quantiles.items()
        )
    )
