"""Readers for plain Parquet tables, each stored as a `<table>.parquet` file or folder."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardstar.schemas import Table

Star = Mapping[Table, DataFrame]
"""The star schema: the fact table and its four dimensions."""

# Parquet options for admissions. zstd halves the size of their hex keys, which the default codec
# fails to compress.
COMPACT_WRITE_OPTIONS = {"compression": "zstd"}

_MIN_REPARTITION_GAIN = 2


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table lazily, using its declared schema to skip schema inference."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few input splits to keep them busy.

    The first column must be a row identifier. Large tables have enough splits and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * _MIN_REPARTITION_GAIN <= parallelism:
        return df.repartition(parallelism, df.columns[0])
    return df


def literal_table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it doesn't start a Python worker."""
    records = [dict(zip(schema.fieldNames(), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
