"""Queries that run the data quality checks on a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession

from wardstar.folders import read_star, read_table, create_scratch_warehouse
from wardstar.quality import anomalies, constraints, repair
from wardstar.schemas import FACTS, STAGING


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys in the star schema.

    Returns one row per table and key, ignoring case and trailing spaces. The result is empty for
    a valid warehouse.
    """
    return constraints.find_duplicate_natural_keys(read_star(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts that reference a missing dimension row.

    Returns one row per fact and foreign key column. The result is empty for a valid warehouse.
    """
    return constraints.find_orphaned_facts(read_star(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows with a missing mandatory value and report the effect on the load.

    The effect is `no_fact` for the admission date, `no_patient` for a patient identity field, and
    `no_member` for a doctor, hospital or insurer.
    """
    return constraints.find_missing_mandatory_values(
        read_table(spark, data_dir, STAGING)
    )


def unknown_member_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly share of facts that reference each dimension's unknown member."""
    return constraints.unknown_member_rates(read_table(spark, data_dir, FACTS))


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix duplicate keys and orphaned foreign keys in a scratch copy and count the changes."""
    return repair.repair(create_scratch_warehouse(spark, data_dir))


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged corrections that are ignored because the load never updates an existing key.

    Returns one row per fact and field that differs by more than case or trailing spaces.
    """
    staging = read_table(spark, data_dir, STAGING)
    return anomalies.ignored_corrections(staging, read_star(spark, data_dir))


def duplicate_billing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays duplicated because a corrected bill or room produced a new business key.

    A stay is identified by patient, admission date, doctor, hospital and condition. Its latest
    fact is treated as the final bill, and the rest as excess billing.
    """
    return anomalies.find_double_billed_stays(read_table(spark, data_dir, FACTS))


def patient_age_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with inconsistent recorded ages.

    Their ages imply birth years two or more years apart, which indicates a typo or different
    people with the same name merged into one record.
    """
    return anomalies.find_inconsistent_ages(read_table(spark, data_dir, FACTS))
