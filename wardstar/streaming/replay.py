"""Replay stored data through a streaming job for backfills or testing."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardstar.sources.filesystem import FileSystem
from wardstar.sources.scratch import new_scratch_path
from wardstar.sources.store import TableStore
from wardstar.streaming.source import folder_stream

StreamingJob = Callable[[DataFrame, str], DataStreamWriter]
"""Takes a stream and a path, and returns a writer that maintains the tables at that path."""


def replay(df: DataFrame, job: StreamingJob, num_batches: int = 3) -> TableStore:
    """Stream `df` through `job` in hash-partitioned micro-batches that ignore row order.

    The job is stopped and restarted halfway through.
    """
    spark = df.sparkSession
    pending_dir, input_dir, store_path = (
        new_scratch_path(spark, name) for name in ("outbox", "inbox", "tables")
    )
    batch_index = F.pmod(F.xxhash64(df.columns[0]), F.lit(num_batches))
    df.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
        pending_dir
    )
    if not FileSystem(spark, pending_dir).names_in(pending_dir):
        df.write.parquet(f"{pending_dir}/delivery=0")

    for phase in deliver_in_two_phases(spark, pending_dir, input_dir):
        next(phase)
        query = job(
            folder_stream(spark, df.schema).parquet(input_dir), store_path
        ).start()
        try:
            query.processAllAvailable()
            for _ in phase:
                query.processAllAvailable()
        finally:
            query.stop()
    return TableStore(spark, store_path)


def deliver_in_two_phases(
    spark: SparkSession, pending_dir: str, input_dir: str
) -> Iterator[Iterator[str]]:
    """Split the `<name>=<number>` partitions of `pending_dir` into two phases, in numeric order.

    Each non-empty phase is an iterator that moves partitions to `input_dir` as it is consumed.
    """
    fs = FileSystem(spark, pending_dir)

    def move_partition(name: str) -> str:
        fs.move(f"{pending_dir}/{name}", f"{input_dir}/{name}")
        return name

    fs.make_folder(input_dir)
    partitions = sorted(
        fs.names_in(pending_dir), key=lambda name: int(name.partition("=")[2])
    )
    midpoint = len(partitions) // 2
    return (
        map(move_partition, phase)
        for phase in (partitions[:midpoint], partitions[midpoint:])
        if phase
    )
