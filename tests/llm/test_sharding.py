"""Sharding produces contiguous shards, never splits a group, and minimizes the largest shard."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.documents import documents, edge_case_rows, generate_text, write_corpus
from tests.support import create_df, physical_plan, collect_sorted_rows
from wardstar.llm import queries
from wardstar.llm.sharding import assign_shards, write_shards


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    """Compute the optimal maximum shard size by dynamic programming over the last split point."""
    offsets = np.cumsum([0, *sizes])
    dp = offsets
    for _ in range(num_shards - 1):
        dp = np.array(
            [
                np.maximum(dp[: i + 1], end - offsets[: i + 1]).min()
                for i, end in enumerate(offsets)
            ]
        )
    return dp[-1]


def random_sizes(count: int, seed: int) -> list[int]:
    rng = random.Random(seed)
    return [int(rng.paretovariate(1.3) * 50) for _ in range(count)]


@pytest.mark.parametrize(
    "sizes, shards",
    [
        (random_sizes(1_500, seed=1), 7),
        (random_sizes(400, seed=2), 40),
        ([*random_sizes(200, seed=3), 90_000, *random_sizes(100, seed=4)], 9),
        ([10] * 21, 5),
        ([5, 900, 5], 6),
        ([3, 4], 1),
    ],
)
def test_minimizes_max_shard_size(spread_out, sizes, shards):
    df = create_df(spread_out, "doc_id long, bytes long", list(enumerate(sizes)))
    sharded_df = assign_shards(df, F.col("doc_id"), F.col("bytes"), shards, reach=4)
    assignments = collect_sorted_rows(sharded_df, "doc_id", "shard", "slot")

    positions = [row[1:] for row in assignments]
    row_counts = Counter(shard for shard, _ in positions)
    assert list(row_counts) == list(range(min(shards, len(sizes))))
    assert positions == [
        (shard, slot) for shard, n in row_counts.items() for slot in range(n)
    ]
    shard_sizes = np.bincount([shard for shard, _ in positions], sizes)
    assert shard_sizes.max() == optimal_max_shard_size(sizes, shards)


def test_query_colocates_duplicates_and_balances_other_shards(spread_out, tmp_path):
    duplicates = [(doc_id, generate_text(0, 900)) for doc_id in range(1_000, 1_600)]
    rows = [
        *((doc_id, generate_text(doc_id, 300)) for doc_id in range(1, 1_000)),
        *duplicates,
        *edge_case_rows(2_000),
    ]
    result_df = queries.document_shards(spread_out, write_corpus(tmp_path, rows))
    assert "Python" not in physical_plan(result_df)
    manifest = result_df.collect()

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes") for doc_id, text in encoded
    ]
    assert Counter(tuple(row[:4]) for row in manifest) == Counter(expected)
    by_shard = defaultdict(list)
    for row in manifest:
        by_shard[row.shard].append(row)
    assert sorted(by_shard) == list(range(40))
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in by_shard.values()
    )
    assert (
        len({row.shard for row in manifest if row.doc_id in range(1_000, 1_600)}) == 1
    )
    shard_sizes = sorted(sum(row.size for row in shard) for shard in by_shard.values())
    assert shard_sizes[-4] < 1.25 * shard_sizes[4]


def test_written_shards_preserve_columns_and_slot_order(spark, tmp_path):
    docs = documents(
        spark,
        [(doc_id, generate_text(doc_id, 5), "ab"[doc_id % 2]) for doc_id in range(9)],
    )
    docs = docs.union(documents(spark, [(9, None, None)]))
    sharded_df = assign_shards(docs, F.col("source"), F.length("text"), shards=3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    tables = [
        pq.read_table(tmp_path / "shards" / f"shard={shard}") for shard in range(3)
    ]
    assert [table["doc_id"].to_pylist() for table in tables] == [
        [9],
        [0, 2, 4, 6, 8],
        [1, 3, 5, 7],
    ]
    assert tables[0].column_names == [*docs.columns, "slot"]


def test_empty_corpus(spark, tmp_path):
    assert queries.document_shards(spark, write_corpus(tmp_path, [])).count() == 0
