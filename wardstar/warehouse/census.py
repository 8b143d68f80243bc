"""Row counts and change metrics for warehouse tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.schemas import (
    DIMENSIONS,
    PATIENT_UPDATES,
    PATIENTS,
    STAR_TABLES,
    UNKNOWN_ID,
    WAREHOUSE_TABLES,
    Table,
)
from wardstar.warehouse.tables import Warehouse

_MEASURES = ("rows_before", "inserted", "updated", "rows_after")


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return the total `row_count` and the number of `unknown_members` per `table_name`."""
    table_counts = (
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"count_if({_is_unknown_member(table)}) AS unknown_members",
        )
        for table in WAREHOUSE_TABLES
    )
    return reduce(DataFrame.union, table_counts)


def summarize_table_changes(before: Warehouse, after: Warehouse) -> DataFrame:
    """Summarize the changes to each star schema table between two warehouse snapshots.

    Returns one row per `table_name` with `rows_before`, `inserted`, `updated` (the number of
    updates, not of distinct rows), `rows_after` and the final `max_id`.
    """
    tagged_ids = [
        _select_tagged_ids(
            after.added_since(before, PATIENT_UPDATES), PATIENTS, "updated"
        )
    ]
    for table in STAR_TABLES:
        tagged_ids += [
            _select_tagged_ids(before.read(table), table, "rows_before"),
            _select_tagged_ids(after.added_since(before, table), table, "inserted"),
            _select_tagged_ids(after.read(table), table, "rows_after"),
        ]
    # Placeholder rows keep empty tables in the result without affecting the counts.
    placeholders = after.spark.range(1, numPartitions=1).select(
        F.explode(F.lit([table.name for table in STAR_TABLES])), F.lit("listed"), "id"
    )
    return (
        reduce(DataFrame.union, [*tagged_ids, placeholders])
        .groupBy("table_name")
        .agg(
            *(F.count_if(F.col("measure") == name).alias(name) for name in _MEASURES),
            F.max(F.when(F.col("measure") == "rows_after", F.col("id"))).alias(
                "max_id"
            ),
        )
    )


def _is_unknown_member(table: Table) -> str:
    return f"{table.id} = {UNKNOWN_ID}" if table in DIMENSIONS else "false"


def _select_tagged_ids(df: DataFrame, table: Table, measure: str) -> DataFrame:
    return df.selectExpr(
        f"'{table.name}' AS table_name", f"'{measure}' AS measure", f"{table.id} AS id"
    )
