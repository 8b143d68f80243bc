"""Publish staging and the star schema as Parquet or database tables for external tools."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.folders import read_star
from wardstar.functions.measures import zero_if_null, stay_days, total_or_zero
from wardstar.schemas import DIMENSIONS, FACTS, STAGING, TEXT, Table, struct_of
from wardstar.session import run_concurrently
from wardstar.sources import jdbc
from wardstar.sources.filesystem import FileSystem
from wardstar.sources.tables import literal_table, table_path
from wardstar.warehouse.facts import with_packed_key

# Dimensions come before the fact table that references them.
PUBLISHED_TABLES = (STAGING, *DIMENSIONS, FACTS)

STAR_FOLDER = "star"

Destination = str | jdbc.Database
"""A database, or a directory in which tables are written to `star/<table>.parquet`."""


def publish_star(
    spark: SparkSession,
    warehouse_path: str,
    destination: Destination,
    before_facts: Callable[[], None] = lambda: None,
) -> None:
    """Atomically replace the six published tables with a snapshot of the warehouse.

    `before_facts` is called once the five non-fact tables are written. If it or any other step
    fails, the error propagates and the previously published tables remain intact.
    """
    snapshot = read_star(spark, warehouse_path)
    tables = {table: snapshot[table] for table in PUBLISHED_TABLES}
    facts = tables.pop(FACTS).withColumn("length_of_stay", stay_days())

    def write_all(write: Callable[[Table, DataFrame], None]) -> None:
        run_concurrently(
            spark, (partial(write, table, df) for table, df in tables.items())
        )
        before_facts()
        write(FACTS, facts)

    if isinstance(destination, jdbc.Database):
        with jdbc.replacing_rows(spark, destination) as load:
            write_all(lambda table, df: load(table.name, df))
    else:
        with FileSystem(spark, destination).replacing(
            f"{destination}/{STAR_FOLDER}"
        ) as temp_dir:
            write_all(lambda table, df: df.write.parquet(table_path(temp_dir, table)))


def read_published(
    spark: SparkSession, destination: Destination
) -> dict[Table, DataFrame]:
    """Read the six published tables as an external tool would."""
    if isinstance(destination, jdbc.Database):
        return {
            table: jdbc.read_table(spark, destination, table.name)
            for table in PUBLISHED_TABLES
        }
    star_dir = f"{destination}/{STAR_FOLDER}"
    return {
        table: spark.read.parquet(table_path(star_dir, table))
        for table in PUBLISHED_TABLES
    }


def compute_control_totals(published: Mapping[Table, DataFrame]) -> DataFrame:
    """Compute each table's row count, total key length, and totals of the facts that join to it."""
    # Placeholder rows keep empty tables in the result without affecting the totals.
    table_names = [(table.name,) for table in published]
    metric_dfs = [
        literal_table(
            published[FACTS].sparkSession, table_names, struct_of(table_name=TEXT)
        )
    ]
    for table, df in published.items():
        key_col = table.natural_key if table in DIMENSIONS else "source_admission_id"
        table_name_col = F.lit(table.name).alias("table_name")
        matched_df = _compute_matched_fact_totals(published[FACTS], table, df)
        metric_dfs.append(
            df.select(table_name_col, zero_if_null(F.length(key_col)).alias("chars"))
        )
        metric_dfs.append(matched_df.select(table_name_col, "facts", "billing", "days"))
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
        .groupBy("table_name")
        .agg(
            F.count("chars").alias("row_count"),
            zero_if_null(F.sum("chars")).alias("key_chars"),
            zero_if_null(F.sum("facts")).alias("linked_facts"),
            total_or_zero("billing").alias("total_billing"),
            zero_if_null(F.sum("days")).alias("stay_days"),
        )
    )


def _compute_matched_fact_totals(
    facts: DataFrame, table: Table, table_df: DataFrame
) -> DataFrame:
    """Return count, billing and length-of-stay subtotals for the `facts` that match `table_df`."""
    measures = {
        "facts": F.lit(1),
        "billing": F.col("billing_amount"),
        "days": F.col("length_of_stay"),
    }
    if table is FACTS:
        return facts.withColumns(measures)
    if table is STAGING:
        facts = with_packed_key(facts)
        table_df = with_packed_key(table_df)
    agg_exprs = (F.sum(measure).alias(name) for name, measure in measures.items())
    subtotals_df = facts.groupBy(table.id).agg(*agg_exprs)
    return subtotals_df.join(
        table_df.select(table.id).distinct(), table.id, "left_semi"
    )
