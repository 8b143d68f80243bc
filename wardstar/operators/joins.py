"""Join helpers that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.sources.scratch import materialize

# Maximum number of key hashes to broadcast, at eight bytes each.
MAX_BROADCAST_KEYS = 1_000_000
# Approximate size of a full row, measured in key hashes.
_KEYS_PER_ROW = 20


def fits_broadcast(size: int) -> bool:
    """Return whether `size` rows of a few numeric columns are small enough to broadcast."""
    return size <= MAX_BROADCAST_KEYS


def broadcast_if_small(keys: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint to `keys` (`size` rows of a few numeric columns) if it is small."""
    return F.broadcast(keys) if fits_broadcast(size) else keys


def prefilter_by_keys(
    existing: DataFrame, key: Column, batch_keys: DataFrame, batch_size: int
) -> DataFrame:
    """Drop rows of `existing` whose `key` cannot be in `batch_keys`, which has `batch_size` rows.

    A small batch's key hashes are broadcast, so a subsequent join scans a large table but shuffles
    very little of it. For a larger batch, `existing` is returned unfiltered.
    """
    if batch_size > MAX_BROADCAST_KEYS:
        return existing
    hashes = batch_keys.select(F.xxhash64(*batch_keys.columns).alias("_key_hash"))
    return existing.join(
        F.broadcast(hashes), F.xxhash64(key) == F.col("_key_hash"), "left_semi"
    )


def filter_new_rows(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return rows whose `key` is not in the much larger `existing`. Reads `rows` several times.

    The existing keys are deduplicated because Spark cannot split a skewed key on the right side
    of an anti-join.
    """
    known_keys = prefilter_by_keys(
        existing.select(key), F.col(key), rows.select(key), rows.count()
    )
    return rows.join(known_keys.distinct(), key, "left_anti")


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add aggregates over each row's group of non-null `keys`. Reads `rows` twice.

    A window would send a whole group to one task. Here groups are aggregated before the shuffle,
    and the join is either broadcast or split where it is skewed.
    """
    return rows.join(
        materialize(rows.groupBy(*keys).agg(*aggregates), "group-totals"), list(keys)
    )


def repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicated values of `keys`, materialized so that they are cheap to join."""
    duplicates = rows.groupBy(*keys).count().filter(F.col("count") > 1)
    return materialize(duplicates.select(*keys), "repeated-keys")


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[Column | str], size: int
) -> tuple[DataFrame, DataFrame]:
    """Split `size` rows into those known to be unique on `keys` and duplicate candidates.

    Only hashes are shuffled. Duplicate hashes populate a fixed-size Bloom filter that can always
    be broadcast, so the candidates include every duplicate plus some false positives. Small inputs
    don't justify the extra jobs and are returned entirely as candidates. Reads `rows` several
    times.
    """
    if fits_broadcast(size * _KEYS_PER_ROW):
        return rows.limit(0), rows.coalesce(1)
    hashed = rows.withColumn("_hash", F.xxhash64(*keys))
    word_index = F.pmod("_hash", F.lit(MAX_BROADCAST_KEYS))
    mask = F.expr(
        " | ".join(f"shiftleft(1L, int((_hash >> {bit}) & 63))" for bit in (46, 52, 58))
    )
    duplicates = hashed.groupBy("_hash").count().filter(F.col("count") > 1)
    bloom_filter = duplicates.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    bloom_filter = F.broadcast(materialize(bloom_filter, "repeated-hashes"))
    joined = hashed.join(bloom_filter, word_index == F.col("_word"), "left")
    is_hit = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    unique, candidates = (
        joined.filter(cond).select(*rows.columns) for cond in (~is_hit, is_hit)
    )
    return unique, candidates
