"""Warehouse jobs that run on a working copy of the tables in a data directory."""

from collections.abc import Mapping
from contextlib import nullcontext, suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.folders import read_star, read_table, create_scratch_warehouse
from wardstar.operators.numbering import highest_id
from wardstar.schemas import (
    DIMENSIONS,
    DOCTORS,
    FACTS,
    HOSPITALS,
    INSURERS,
    PATIENT_UPDATES,
    PATIENTS,
    STAGING,
    WAREHOUSE_TABLES,
    Dimension,
)
from wardstar.sources.scratch import materialize, new_scratch_path
from wardstar.sources.store import TableStore
from wardstar.warehouse import census, exports, facts, insurer_history, publishing
from wardstar.warehouse.patients import rank_visits
from wardstar.warehouse.tables import Warehouse, create_warehouse


class _SimulatedFailure(Exception):
    """Raised deliberately to test failure recovery."""


def warehouse_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's rows after initializing an existing warehouse, and after resetting it.

    Initialization preserves existing data. A reset leaves only each dimension's unknown member.
    """
    path = create_scratch_warehouse(spark, data_dir, WAREHOUSE_TABLES).path
    counts_by_phase = {
        "create": census.count_table_rows(create_warehouse(spark, path)),
        "reset": census.count_table_rows(create_warehouse(spark, path, reset=True)),
    }
    return _union_with_labels("phase", counts_by_phase)


def rank_patient_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each patient's staged rows, latest first, to show which one updates the patient."""
    return rank_visits(read_table(spark, data_dir, STAGING))


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, deterministic surrogate keys to the staged batch's new admissions.

    Keys start after the highest stored id and are assigned in business key order.
    """
    staged_df = read_table(spark, data_dir, STAGING).withColumn("batch_id", F.lit(1))
    stored_df = read_table(spark, data_dir, FACTS)
    return facts.assign_admission_ids(
        staged_df, stored_df, highest_id(stored_df, FACTS.id)
    ).drop("batch_id")


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged corrections into the stored admissions and write the result as a table.

    Returns the whole table, each row marked `inserted`, `updated` or `unchanged`.
    """
    admissions_df = read_table(spark, data_dir, FACTS).select(
        FACTS.id,
        "source_admission_id",
        "admission_date",
        "billing_amount",
        *facts.CORRECTABLE_COLUMNS
    )
    merged_df = facts.apply_corrections(
        admissions_df, read_table(spark, data_dir, STAGING)
    )
    return TableStore(spark, new_scratch_path(spark, "corrected")).publish(
        "admissions", merged_df
    )


def publish_reporting_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema into one wide table that dashboards read by admission year.

    Returns the published table, one row per fact. Facts with a missing dimension member are kept,
    with nulls for its attributes.
    """
    return exports.publish_report(
        read_star(spark, data_dir), new_scratch_path(spark, "reporting")
    )


def patient_insurer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each patient's insurer history (SCD Type 2), then update it with the staged batch.

    One row per period of consecutive admission dates with the same insurer, valid until the next
    period starts.
    """
    store = TableStore(spark, new_scratch_path(spark, "history"))
    insurer_history.build_history(store, read_star(spark, data_dir))
    insurer_history.update_history(store, read_table(spark, data_dir, STAGING))
    return insurer_history.read_history(store)


def _raise_simulated_failure() -> None:
    raise _SimulatedFailure


def _union_with_labels(
    label_col: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union the DataFrames, adding each one's label as a leading column named `label_col`."""
    labelled_dfs = (
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.union, labelled_dfs)
