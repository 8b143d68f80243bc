"""Read tables from a job's data directory.

The directory contains a warehouse, plain Parquet tables, or both. Warehouse tables are read as of
the latest commit; other tables are read from `<table>.parquet`. Jobs never modify the directory:
load and repair jobs write to a scratch copy.
"""

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from wardstar.schemas import RAW, STAR_TABLES, Table
from wardstar.sources.scratch import new_scratch_path
from wardstar.sources.tables import Star, scan_table, repartition_if_few_splits
from wardstar.warehouse.tables import Warehouse, clone_warehouse


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table, selecting exactly the columns declared in its schema."""
    return _LazyTableReader(spark, data_dir)[table]


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the fact and dimension tables as of the same commit."""
    return _LazyTableReader(spark, data_dir)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed, repartitioning if needed to parallelise the expensive cleaning step."""
    return repartition_if_few_splits(read_table(spark, data_dir, RAW))


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, tables: Iterable[Table] = STAR_TABLES
) -> Warehouse:
    """Clone the data directory's tables into a new warehouse in scratch storage."""
    return clone_warehouse(
        spark, data_dir, new_scratch_path(spark, "warehouse"), tables
    )


class _LazyTableReader(Mapping):
    """Opens tables on first access, so the directory only needs the tables that a job reads."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._data_dir = data_dir
        self._warehouse = Warehouse(spark, data_dir)
        self._opened: dict[Table, DataFrame] = {}

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def __iter__(self) -> Iterator[Table]:
        return iter(STAR_TABLES)

    def __len__(self) -> int:
        return len(STAR_TABLES)

    def _open(self, table: Table) -> DataFrame:
        if self._warehouse.has(table):
            return self._warehouse.read(table).select(*table.columns)
        return scan_table(self._warehouse.spark, self._data_dir, table)
