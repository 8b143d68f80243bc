"""A table of counts per symbol and state, sharded so it need not fit on a single machine.

Each DataFrame row is one `shard`, holding the packed `counts` for a range of symbols. Counts are
summed as float64 and serialised as float32. An extra shard stores a few totals as float64.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.batches import groups

_SHARD_ROWS = 1 << 14
_TOTALS_SHARD = -1

PARTIAL_COUNTS_SCHEMA = "shard long, places binary, counts binary"


def shard_for_symbol(symbol: Column) -> Column:
    return F.floor(symbol / _SHARD_ROWS)


def iter_shard_slices(symbols: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Split sorted `symbols` by shard, yielding each shard id and its slice of the array."""
    shards = symbols // _SHARD_ROWS
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(shards, prepend=-1)), len(shards)]
    ):
        yield int(shards[start]), slice(start, end)


def encode_partial_counts(
    totals: np.ndarray, symbols: np.ndarray, counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Encode one task's partial aggregates: its `totals`, and `counts[i]` for each `symbols[i]`."""
    nonzero = np.flatnonzero(counts.any(axis=1))
    nonzero = nonzero[np.argsort(symbols[nonzero])]

    def encode_shard(
        shard: int, offsets: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        offsets = offsets.astype("<u2").tobytes()
        counts = _pack_counts(shard, counts)
        return pa.record_batch(
            {"shard": [shard], "places": [offsets], "counts": [counts]}
        )

    yield encode_shard(_TOTALS_SHARD, np.arange(len(totals)), totals)
    for shard, span in iter_shard_slices(symbols[nonzero]):
        yield encode_shard(
            shard, symbols[nonzero[span]] % _SHARD_ROWS, counts[nonzero[span]]
        )


def sum_partial_counts(partials: DataFrame, states: int) -> DataFrame:
    """Sum the output of `encode_partial_counts` by shard to build the count table."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "shard"):
            sums = np.zeros((_SHARD_ROWS, states))
            for batch in group:
                for row in zip(*batch.columns):
                    shard, offsets, counts = (value.as_py() for value in row)
                    sums[np.frombuffer(offsets, "<u2")] += _unpack_counts(
                        shard, counts, states
                    )
            yield pa.record_batch(
                {"shard": [shard], "counts": [_pack_counts(shard, sums)]}
            )

    sorted_partials = partials.repartition("shard").sortWithinPartitions("shard")
    return sorted_partials.mapInArrow(sum_partition, "shard long, counts binary")


def collect_head_counts(
    table: DataFrame, symbols: int, states: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the zero-padded totals and the first `symbols` rows of counts to the driver."""
    totals, *shards = np.zeros((symbols // _SHARD_ROWS + 2, _SHARD_ROWS, states))
    for shard, counts in table.filter(F.col("shard") < len(shards)).collect():
        (totals if shard == _TOTALS_SHARD else shards[shard])[:] = _unpack_counts(
            shard, counts, states
        )
    return totals, np.vstack(shards)[:symbols]


def with_counts(requests: DataFrame, table: DataFrame, states: int) -> DataFrame:
    """Add packed `counts` to each request row, which lists `symbols` from a single `shard`.

    Each shard is loaded first, then any number of requests are streamed against it in batches.
    """
    schema = requests.withColumn("counts", F.lit(None).cast("binary")).schema

    def look_up_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "shard"):
            counts = np.zeros((_SHARD_ROWS, states))
            for batch in group:
                shard, packed = batch["shard"][0].as_py(), batch["counts"][0]
                if packed.is_valid:
                    counts, batch = (
                        _unpack_counts(shard, packed.as_py(), states),
                        batch[1:],
                    )
                offsets = (
                    symbols.values.to_numpy() % _SHARD_ROWS
                    for symbols in batch["symbols"]
                )
                results = [
                    _pack_counts(shard, counts.take(indices, axis=0))
                    for indices in offsets
                ]
                if results:
                    request_batch = batch.drop_columns("counts")
                    yield request_batch.append_column(
                        "counts", pa.array(results, packed.type)
                    )

    rows = requests.unionByName(table, allowMissingColumns=True).repartition("shard")
    return rows.sortWithinPartitions("shard", F.isnull("counts")).mapInArrow(
        look_up_counts, schema
    )


def stack_counts(rows: pa.Table, states: int) -> np.ndarray:
    """Unpack the `counts` of all rows and stack them vertically into one matrix."""
    shard_counts = zip(rows["shard"].to_pylist(), rows["counts"])
    arrays = (
        _unpack_counts(shard, counts.as_buffer(), states)
        for shard, counts in shard_counts
    )
    return np.vstack([np.empty((0, states)), *arrays])


def _pack_counts(shard: int, counts: np.ndarray) -> bytes:
    return counts.astype(_count_dtype(shard), copy=False).tobytes()


def _unpack_counts(shard: int, counts: bytes, states: int) -> np.ndarray:
    return np.frombuffer(counts, _count_dtype(shard)).reshape(-1, states)


def _count_dtype(shard: int) -> str:
    return "<f8" if shard == _TOTALS_SHARD else "<f4"
