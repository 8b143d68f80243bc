"""Sweep-line operations on half-open date intervals `[start, stop)`.

Intervals are first aggregated to one row per key and day. This bounds each window partition by
the number of calendar days, regardless of how many intervals a key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def compute_overlap_runs(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each key's timeline into runs with a constant, non-zero interval count (`depth`)."""
    endpoints = F.array(
        F.struct(F.col("start"), F.lit(1).alias("step")),
        F.struct(F.col("stop").alias("start"), F.lit(-1).alias("step")),
    )
    deltas = _drop_empty_intervals(intervals).select(*keys, F.inline(endpoints))
    daily_deltas = deltas.groupBy(*keys, "start").agg(F.sum("step").alias("step"))
    key_window = Window.partitionBy(*keys).orderBy("start")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_deltas.select(
        *keys,
        "start",
        F.lead("start").over(key_window).alias("stop"),
        F.sum("step").over(running_window).alias("depth"),
    ).filter(F.col("depth") > 0)


def compute_daily_depth(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and covered `day`, with the number of active intervals as `depth`."""
    days = F.explode(F.sequence("start", F.date_sub("stop", 1))).alias("day")
    return compute_overlap_runs(intervals, keys).select(*keys, days, "depth")


def trim_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim intervals to remove overlaps within each key while covering the same days."""
    longest = (
        _drop_empty_intervals(intervals)
        .groupBy(*keys, "start")
        .agg(F.max("stop").alias("stop"))
    )
    trimmed_start = F.greatest(
        "start", F.max("stop").over(_preceding_rows_window(keys))
    )
    return _drop_empty_intervals(longest.withColumn("start", trimmed_start))


def with_chain_start(daily_intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `chain_start`, the first day of each chain of overlapping intervals (gaps and islands).

    The input must have one row per key and `start`.
    """
    overlaps_previous = F.col("start") < F.max("stop").over(
        _preceding_rows_window(keys)
    )
    marked = daily_intervals.withColumn(
        "chain_start", F.when(overlaps_previous, None).otherwise(F.col("start"))
    )
    window = _preceding_rows_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return marked.withColumn("chain_start", F.max("chain_start").over(window))


def _preceding_rows_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _drop_empty_intervals(intervals: DataFrame) -> DataFrame:
    return intervals.filter(F.col("start") < F.col("stop"))
