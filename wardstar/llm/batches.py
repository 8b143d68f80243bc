"""Run Python over a text column in chunks, so memory use is independent of session settings."""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 19


def utf8_bytes(text: Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices, each at most `chunk_bytes` plus the size of its first text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(texts)]))


def groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group consecutive rows by `key` into lazy iterators of batches. Keys must be non-null."""

    def split_batches_by_key() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = (
                np.flatnonzero(np.diff(batch[key].to_numpy(zero_copy_only=False))) + 1
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    return (
        group
        for _, group in groupby(
            split_batches_by_key(), lambda batch: batch[key][0].as_py()
        )
    )


def map_text_arrays(
    text: Column, func: Callable[[pa.Array], Sequence], data_type: str, chunk_bytes: int
) -> Column:
    """Apply `func` to chunks of texts as Arrow arrays, returning a column of `data_type`."""
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(texts[rows]), arrow_type)
            for rows in chunk_slices(texts, chunk_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, data_type)(utf8_bytes(text))


def map_texts(
    text: Column, func: Callable[[list[bytes]], Sequence], data_type: str
) -> Column:
    """Apply `func` to lists of UTF-8 encoded texts, returning a column of `data_type`."""
    return map_text_arrays(
        text, lambda texts: func(texts.to_pylist()), data_type, CHUNK_BYTES
    )


def map_each_text(
    text: Column, func: Callable[[bytes], object], data_type: str
) -> Column:
    """Apply `func` to each UTF-8 encoded text, returning a column of `data_type`."""
    return map_texts(text, lambda texts: list(map(func, texts)), data_type)
