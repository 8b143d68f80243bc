"""Queries that replay a data directory's tables through streaming jobs and return final state."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardstar.folders import read_feed, read_star, read_table, create_scratch_warehouse
from wardstar.schemas import FACTS, RAW, STAGING, UPLOAD_FILES
from wardstar.sources.scratch import new_scratch_path
from wardstar.streaming import admissions, lines
from wardstar.streaming.replay import deliver_in_two_phases, replay
from wardstar.warehouse.tables import Warehouse


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine incoming lines and return counts per upload and hospital.

    The quarantine reason `too_wide` takes precedence over `incomplete`. Lines are not deduplicated.
    """
    return replay(read_feed(spark, data_dir), lines.route_lines).read(
        lines.ROUTE_COUNTS_TABLE
    )


def stream_hospital_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue per hospital from incoming lines, deduplicated by admission.

    This reports revenue not yet loaded into the warehouse, so stored admissions are excluded.
    """
    job = partial(lines.keep_revenue_current, facts=read_table(spark, data_dir, FACTS))
    return replay(read_feed(spark, data_dir), job).read(lines.MONTHLY_REVENUE_TABLE)


def stream_patient_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert patients from staged rows that may arrive out of order.

    A late-arriving row is counted, but never overwrites the attributes from a more recent visit.
    """
    store = replay(
        read_table(spark, data_dir, STAGING), admissions.keep_patients_current
    )
    return admissions.current_patients(store)


def stream_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update nightly occupancy from staged admissions, using the stored facts as a baseline.

    Returns one row per hospital and night occupied by a new admission, with no late-data cutoff.
    """
    job = partial(admissions.keep_occupancy_current, star=read_star(spark, data_dir))
    return admissions.read_updated_nights(
        replay(read_table(spark, data_dir, STAGING), job)
    )


def stream_readmission_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag admissions within 30 days of a discharge, from facts that may arrive out of order.

    An alert is raised once both stays have arrived, in either order.
    """
    facts = read_table(spark, data_dir, FACTS).select(*admissions.ALERT_INPUT_COLUMNS)
    return admissions.read_current_alerts(replay(facts, admissions.raise_alerts))
