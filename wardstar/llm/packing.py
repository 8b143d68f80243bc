"""Pack document pieces into training sequences using best-fit bin packing on a length histogram."""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wardstar.functions.tuning import array_literal
from wardstar.sources.scratch import materialize
from wardstar.sources.tables import literal_table

SEQUENCE_TOKENS = 4096


class SlotRange(NamedTuple):
    """Slots for the pieces of one length with ranks in `[first_rank, end_rank)`.

    Pieces are assigned to consecutive sequences, `per_sequence` to each, starting at `first_offset`.
    """

    slot_length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


_PLAN_SCHEMA = StructType([StructField(name, LongType()) for name in SlotRange._fields])


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    order_by: Sequence[Column | str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add `sequence_id` and `offset` to place each piece, unsplit, in a sequence of `capacity` tokens.

    The result matches best-fit decreasing. Sequences are numbered from 0 and filled without gaps.
    `order_by` breaks ties between pieces of equal `length`, so the packing does not depend on input
    partitioning. Duplicate rows each get their own slot. Raises ValueError if any `length` is null
    or not between 1 and `capacity`.

    Only the length histogram is collected to the driver, and only the packing plan is broadcast.
    The size of both depends on `capacity` alone.
    """
    wrapped = pieces.select(
        F.struct("*").alias("row"), "length", F.struct(*order_by).alias("order")
    )
    wrapped = materialize(wrapped, "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(wrapped.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    plan = literal_table(
        pieces.sparkSession, plan_slots(histogram, capacity), _PLAN_SCHEMA
    )
    assigned = _rank_within_length(wrapped, histogram, capacity).join(
        F.broadcast(plan),
        F.expr("length = slot_length AND rank >= first_rank AND rank < end_rank"),
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) DIV per_sequence")
    offset = F.expr("first_offset + (rank - first_rank) % per_sequence * length")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per `sequence_id`.

    Each row has the binary token `ids`, plus the `doc_ids` and their start `offsets` for masking
    attention between documents.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Build a best-fit decreasing plan, treating identically filled sequences as a single run.

    Each length splits at most two runs and opens at most one, so there are never more than
    `3 * capacity` runs, regardless of the number of pieces.
    """
    plan = []
    next_sequence_id = 0
    # Each run is (free space per sequence, first sequence id, sequence count), sorted by free space.
    runs: list[tuple[int, int, int]] = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            best_fit_idx = bisect_left(runs, (length,))
            if best_fit_idx < len(runs):
                free_space, first_id, n_sequences = runs.pop(best_fit_idx)
            else:
                free_space = capacity
                first_id = next_sequence_id
                n_sequences = -(-remaining // (capacity // length))
                next_sequence_id += n_sequences
            per_sequence = min(free_space // length, remaining)
            n_used = min(n_sequences, remaining // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_used * per_sequence,
                    first_id,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_used * per_sequence
            insort(runs, (free_space - per_sequence * length, first_id, n_used))
            if n_used < n_sequences:
                insort(runs, (free_space, first_id + n_used, n_sequences - n_used))
    return plan


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Add `rank`, a zero-based row number among pieces of the same length.

    The n pieces of each length are hashed into about sqrt(n) buckets and ranked within them. This
    keeps both window partitions small: the rows per bucket and the buckets per length.
    """
    buckets_per_length = [
        isqrt(histogram.get(length, 1)) for length in range(capacity + 1)
    ]
    n_buckets = F.get(
        array_literal(buckets_per_length, "array<long>"), F.col("length").cast("int")
    )
    bucketed = pieces.withColumn("slice", F.pmod(F.xxhash64("order"), n_buckets))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "slice")
        .count()
        .withColumn("before", rank_offset)
        .drop("count")
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "slice").orderBy("order")) - 1
    )
    ranked = bucketed.withColumn("within", rank_in_bucket).join(
        bucket_offsets, ["length", "slice"]
    )
    return ranked.withColumn("rank", F.col("before") + F.col("within"))
