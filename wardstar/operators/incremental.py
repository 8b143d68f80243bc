"""Incremental table updates whose cost scales with the size of the change, not of the table.

Functions that write return the table's new content for the caller to commit.
"""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.sources.store import Content, TableStore

# Small folders are compacted when a table, or one period partition, has more than this many.
MAX_FOLDERS = 32


def add_to_totals(
    store: TableStore,
    table: str,
    changes: DataFrame,
    keys: Sequence[str],
    period: str | None = None,
) -> Content:
    """Add `changes` to an aggregate table in which every column except `keys` is a sum.

    If `period` names a month or day key, the table is partitioned by it and only the partitions
    affected by `changes` are rewritten. In that case `changes` is read twice.
    """

    def apply_changes(content: Content) -> DataFrame:
        measures = (field for field in changes.schema if field.name not in keys)
        sums = (
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        )
        return store.scan(content).unionByName(changes).groupBy(*keys).agg(*sums)

    existing = store.content(table, changes.schema)
    if not period:
        return store.write(table, apply_changes(existing))
    affected = existing.only(
        row[period] for row in changes.select(period).distinct().collect()
    )
    return (
        existing
        - affected
        + write_by_period(store, table, apply_changes(affected), period)
    )


def write_by_period(
    store: TableStore, table: str, totals: DataFrame, period: str
) -> Content:
    """Write aggregated rows in parallel, with one file per `period` value."""
    parallelism = store.spark.sparkContext.defaultParallelism
    return store.write(
        table, totals.repartition(parallelism, period), slice_by=F.col(period)
    )


def extend(
    store: TableStore,
    table: str,
    added: Content,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Content:
    """Append written content and compact small folders, applying `transform` to compacted rows."""
    content = Content(added.schema) + store.content(table, added.schema) + added
    to_compact = _select_folders_to_compact(store, content)
    if not to_compact.folders:
        return content
    return content - to_compact + store.write(table, transform(store.scan(to_compact)))


def extend_by_period(
    store: TableStore, table: str, added: Content, period: str
) -> Content:
    """Append and compact like `extend`, for content partitioned by the `period` column."""
    content = store.content(table, added.schema) + added
    fragmented = (
        name for name, count in Counter(content.slices).items() if count > MAX_FOLDERS
    )
    selections = (
        _select_folders_to_compact(store, content.only([name])) for name in fragmented
    )
    to_compact = sum(selections, Content(content.schema))
    if not to_compact.folders:
        return content
    compacted = store.scan(to_compact).hint("rebalance", period)
    return content - to_compact + store.write(table, compacted, slice_by=F.col(period))


def upsert(store: TableStore, table: str, updates: DataFrame, key: str) -> Content:
    """Upsert `updates`, superseding all existing rows with the same keys.

    The rows are appended as a new revision, and `read_current` selects the latest one per key.
    """
    revised = updates.withColumn("revision", F.lit(store.version + 1).cast("long"))
    return extend(
        store,
        table,
        store.write(table, revised),
        lambda df: _get_latest_revisions(df, key),
    )


def read_current(store: TableStore, table: str, key: str) -> DataFrame:
    """Read the current rows for each `key` from a table maintained by `upsert`."""
    return _get_latest_revisions(store.read(table), key).drop("revision")


def _select_folders_to_compact(store: TableStore, content: Content) -> Content:
    """Select the smallest folders for compaction when there are more than `MAX_FOLDERS`.

    After the first two, selection stops at a folder larger than all previous ones combined. A row
    is therefore only rewritten into a folder about twice as large, so a few dozen times in total.
    """
    selected, total_bytes = [], 0
    if len(content.folders) > MAX_FOLDERS:
        for size, folder in sorted(
            (store.bytes_in(folder), folder) for folder in content.folders
        ):
            if len(selected) >= 2 and size > total_bytes:
                break
            selected.append(folder)
            total_bytes += size
    return Content(content.schema, tuple(selected))


def _get_latest_revisions(revisions: DataFrame, key: str) -> DataFrame:
    rank = F.rank().over(Window.partitionBy(key).orderBy(F.desc("revision")))
    return (
        revisions.withColumn("_place", rank).filter(F.col("_place") == 1).drop("_place")
    )
