"""A streaming sink that applies each micro-batch to stored tables exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wardstar.sources.scratch import scratch_scope
from wardstar.sources.store import Content, TableStore


@dataclass(frozen=True)
class Changes:
    """The table appends and replacements written by one micro-batch."""

    append: Mapping[str, Content] = field(default_factory=dict)
    replace: Mapping[str, Content] = field(default_factory=dict)


UpdateFn = Callable[[TableStore, DataFrame], Changes]
"""Takes the current tables and a micro-batch, and writes the changes without committing them."""


def to_tables(stream: DataFrame, path: str, update_fn: UpdateFn) -> DataStreamWriter:
    """Build a writer that applies `update_fn` to the tables at `path` and checkpoints there.

    The micro-batch id is committed together with its changes, so retries after a failure are
    idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, path)
        if batch_id <= store.marks.get("delivery", -1):
            # Already committed, but Spark only saves streaming state if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(batch_df.sparkSession):
            changes = update_fn(store, batch_df)
        store.commit(changes.append, changes.replace, marks={"delivery": batch_id})

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{path}/_progress")
