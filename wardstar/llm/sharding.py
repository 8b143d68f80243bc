"""Partition ordered groups of rows into shards, minimising the size of the largest shard."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.tuning import array_literal
from wardstar.operators.numbering import number_within_groups
from wardstar.sources.scratch import materialize

# A group is collected if its distance to a candidate boundary is at most this multiple of its size.
SEARCH_RADIUS = 128


def assign_shards(
    df: DataFrame,
    group_key: Column,
    size: Column,
    shards: int,
    order_by: Sequence[Column | str] = ("doc_id",),
    reach: int = SEARCH_RADIUS,
) -> DataFrame:
    """Add zero-based columns `shard` and `slot`, the consecutive row number within the shard.

    Rows with the same `group_key` (numeric or string) stay together, and each shard is a contiguous
    range of groups. Under those constraints, the largest shard by total `size` is as small as
    possible. Within a group, slots follow `order_by`, and duplicate rows each get their own slot.
    Null keys form one group that sorts first, and a size that is null or below 1 counts as 1. With
    fewer groups than shards, the trailing shards are empty.

    Group sizes are pre-aggregated before any shuffle, and rows are numbered by range partition, so
    no task has to process an entire group or shard.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = df.select(
        F.struct("*").alias("row"),
        group_key.alias("key"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        F.struct(*order_by).alias("order"),
    )
    extents, total = _compute_group_extents(keyed)
    boundaries = _find_shard_boundaries(extents, total, shards, reach)
    starts = sorted(
        extents.filter(F.col("start").isin(boundaries)).select("start", "key").collect()
    )
    start_keys = F.array(*(F.lit(key) for _, key in starts))
    sharded = keyed.withColumn(
        "shard", _bisect_right(start_keys, len(starts), F.col("key"))
    )
    numbered = number_within_groups(sharded, "shard", ["key", "order"], "slot")
    out_row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("slot") - 1)
    )
    return numbered.select(out_row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _compute_group_extents(keyed: DataFrame) -> tuple[DataFrame, int]:
    """Return the cumulative `start` and `end` offsets of each `key`, and the total size."""
    groups = (
        keyed.groupBy("key").agg(F.sum("size").alias("size")).repartitionByRange("key")
    )
    groups = materialize(groups.withColumn("range", F.spark_partition_id()), "groups")
    totals = dict(groups.groupBy("range").sum("size").collect())
    partition_sizes = (
        totals.get(index, 0) for index in range(max(totals, default=0) + 1)
    )
    offsets = list(accumulate(partition_sizes, initial=0))
    window = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.get(array_literal(offsets, "array<long>"), "range") + F.sum("size").over(
        window
    )
    extents = groups.withColumn("end", end).withColumn(
        "start", F.col("end") - F.col("size")
    )
    return materialize(extents.select("key", "start", "end"), "extents"), offsets[-1]


def _find_shard_boundaries(
    extents: DataFrame, total: int, shards: int, reach: int
) -> list[int]:
    """Return the start offset of every shard except the first.

    To avoid collecting all groups, the search solves a relaxed problem that allows a boundary
    anywhere outside a known group. It then collects the groups near those boundaries and repeats.
    Once every boundary falls between groups, the relaxed optimum is feasible and therefore optimal.
    """
    index = _ExtentIndex(total)
    boundaries = []
    unchecked = [total * shard // shards for shard in range(1, shards)]
    while unchecked:
        index.learn(_collect_nearby_groups(extents, unchecked, reach))
        boundaries = _balance_boundaries(
            index, _find_min_capacity(index, shards), shards
        )
        unchecked = [
            boundary for boundary in boundaries if not index.is_boundary(boundary)
        ]
    return boundaries


def _collect_nearby_groups(
    extents: DataFrame, offsets: list[int], reach: int
) -> list[tuple[int, int]]:
    """Collect the extents of groups within `reach` times their own size of any offset.

    `offsets` must be sorted ascending. The number of groups per offset grows with `reach`, but
    only logarithmically with the total size.
    """
    points = array_literal(offsets, "array<long>")
    indexed = extents.withColumn(
        "before", _bisect_right(points, len(offsets), F.col("start"))
    )
    distance = F.least(
        F.col("start") - F.get(points, F.col("before") - 1),
        F.get(points, "before") - F.col("end"),
    )
    nearby_groups = indexed.filter(distance <= reach * (F.col("end") - F.col("start")))
    return nearby_groups.select("start", "end").collect()


class _ExtentIndex:
    """Index of the group extents collected so far, over the offset range 0 to `total`."""

    def __init__(self, total: int):
        self.total = total
        self.ends: dict[int, int] = {}
        self._starts: list[int] = []
        self._boundaries = {0, total}

    def learn(self, extents: Iterable[tuple[int, int]]) -> None:
        self.ends.update(extents)
        self._starts = sorted(self.ends)
        self._boundaries.update(self.ends, self.ends.values())

    def is_boundary(self, offset: int) -> bool:
        return offset in self._boundaries

    def cuts_around(self, offset: int) -> tuple[int, int]:
        """Return the nearest candidate boundaries at or below, and at or above, `offset`."""
        offset = min(max(offset, 0), self.total)
        index = bisect_right(self._starts, offset)
        if index and (start := self._starts[index - 1]) < offset < self.ends[start]:
            return start, self.ends[start]
        return offset, offset

    def floor(self, offset: int) -> int:
        return self.cuts_around(offset)[0]

    def ceiling(self, offset: int) -> int:
        return self.cuts_around(offset)[1]


def _find_min_capacity(index: _ExtentIndex, shards: int) -> int:
    """Binary search for the smallest shard capacity at which greedy packing fits all groups."""

    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(shards):
            offset = index.floor(offset + capacity)
        return offset == index.total

    return bisect_left(range(index.total), True, key=is_feasible)


def _balance_boundaries(index: _ExtentIndex, capacity: int, shards: int) -> list[int]:
    """Choose boundaries that keep each shard within `capacity` and as even as later shards allow.

    Greedy packing would leave the trailing shards empty when a single oversized group determines
    the capacity.
    """
    # With n shards remaining, the rest of the data must fit in them with at least one group each.
    lower_bounds = [index.total]
    upper_bounds = [index.total]
    for _ in range(shards - 1):
        lower_bounds.append(index.ceiling(lower_bounds[-1] - capacity))
        upper_bounds.append(index.floor(upper_bounds[-1] - 1))
    sizes = {start: end - start for start, end in index.ends.items()}
    oversized = {
        start: size for start, size in sizes.items() if size * shards > index.total
    }

    boundaries = [0]
    for shards_left in range(shards - 1, 0, -1):
        start = boundaries[-1]
        oversized_left = [size for offset, size in oversized.items() if offset >= start]
        target = start + (index.total - start - sum(oversized_left)) // max(
            shards_left + 1 - len(oversized_left), 1
        )
        below, above = index.cuts_around(target)
        boundary = min(
            below if target - below <= above - target else above,
            upper_bounds[shards_left],
        )
        boundary = max(boundary, lower_bounds[shards_left], index.ceiling(start + 1))
        boundaries.append(min(boundary, index.floor(start + capacity)))
    return boundaries[1:]


def _bisect_right(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements <= `value` in a sorted array of size `length`, using binary search."""
    if not length:
        return F.lit(0)
    strides = F.lit([1 << bit for bit in reversed(range(length.bit_length()))])

    def advance(count: Column, stride: Column) -> Column:
        return count + F.when(
            F.get(sorted_array, count + stride - 1) <= value, stride
        ).otherwise(0)

    return F.aggregate(strides, F.lit(0), advance)
