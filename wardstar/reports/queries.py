"""Report entry points that run against the tables in a data directory.

Reports use the fact table as stored, including rows with duplicate business keys or missing
dimension members. Reports that track individual patients exclude the unknown patient.
"""

from pyspark.sql import DataFrame, SparkSession

from wardstar.folders import read_star, read_table
from wardstar.reports import (
    capacity,
    case_mix,
    demographics,
    journeys,
    monthly_summary,
    periods,
    revenue,
)
from wardstar.schemas import FACTS, STAGING
from wardstar.sources.scratch import new_scratch_path
from wardstar.sources.store import TableStore
from wardstar.warehouse.facts import filter_new_admissions

EASTERN_STATES = revenue.BoundingBox(south=25, north=48, west=-100, east=-70)


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the calendar dimension spanning all admission and discharge dates.

    One row per day, without gaps. Weekdays are numbered from 1 (Monday).
    """
    store = TableStore(spark, new_scratch_path(spark, "reporting"))
    return store.publish(
        "dim_calendar", periods.build_calendar(read_table(spark, data_dir, FACTS))
    )


def billing_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate admissions and billing by day, month, quarter and year.

    One row per date role (admission or discharge), grain and non-empty period.
    """
    return periods.billing_by_period(read_table(spark, data_dir, FACTS))


def billing_time_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly billing per hospital with year-to-date, prior-month and prior-year values.

    Each date role (admission or discharge) has a series with no gaps from first to last month.
    """
    return periods.billing_trends(read_table(spark, data_dir, FACTS))


def patient_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions, discharges and net change per hospital and month.

    `running_net` is the number of patients admitted but not yet discharged at month end.
    """
    return periods.patient_flow(read_table(spark, data_dir, FACTS))


def hospital_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions, billing, bed days and revenue rank per hospital.

    One row per hospital ID in the fact table, so the totals reconcile with that table.
    """
    return revenue.hospital_revenue(read_star(spark, data_dir))


def hospital_geo_metrics(
    spark: SparkSession, data_dir: str, box: revenue.BoundingBox = EASTERN_STATES
) -> DataFrame:
    """Return coordinates, volume and billing for the hospitals inside a bounding box.

    Hospitals with no fact rows report zeros. The unknown hospital and hospitals without
    coordinates are excluded.
    """
    return revenue.hospital_map(read_star(spark, data_dir), box)


def payer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insurer's share of a hospital's yearly admissions and billing.

    This measures payer concentration. Each share column sums to 1 per hospital and year.
    """
    return revenue.payer_mix(read_star(spark, data_dir))


def top_doctors_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five doctors by billing in each hospital.

    Ties are broken by lowest doctor ID. Unknown doctors and hospitals are excluded.
    """
    return revenue.top_doctors(read_star(spark, data_dir))


def billing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bills that are high outliers for their medical condition.

    An outlier exceeds Q3 + 3 * IQR (interquartile range), using exact quartiles.
    """
    return revenue.billing_outliers(read_table(spark, data_dir, FACTS))


def approx_billing_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each hospital's bills.

    Each estimate is an actual amount, with a rank error of at most 0.05% of the hospital's bills.
    """
    return revenue.billing_percentiles(read_table(spark, data_dir, FACTS))


def length_of_stay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median, min and max length of stay per condition and admission type.

    A stay counts as 0 days if its discharge date is null or precedes its admission date.
    """
    return capacity.stay_summary(read_table(spark, data_dir, FACTS))


def daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occupied beds per hospital and night.

    The tables have no bed counts, so occupancy is a proxy for capacity. The night of discharge is
    not counted.
    """
    return capacity.nightly_occupancy(read_table(spark, data_dir, FACTS))


def peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and peak nightly occupancy per hospital and month, for capacity planning.

    The mean covers every night of the month, including nights with zero occupancy.
    """
    return capacity.monthly_peaks(read_table(spark, data_dir, FACTS))


def shared_room_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rooms occupied by multiple patients on the same night.

    One row per such room, indicating either a shared ward or a booking error.
    """
    return capacity.shared_rooms(read_table(spark, data_dir, FACTS))


def readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of discharges with a readmission within 30 days, per hospital and year.

    Readmissions to any hospital are attributed to the discharging hospital. Same-day readmissions
    are not counted.
    """
    return journeys.readmission_rates(read_table(spark, data_dir, FACTS))


def case_mix_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected bed days, billing and readmissions per hospital and year.

    Expected values are network-wide means for the same age band, condition and admission type.
    """
    return case_mix.build_scorecard(read_table(spark, data_dir, FACTS))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping and back-to-back stays into episodes to get the full length of stay.

    One row per patient and episode. Stays are merged if they share a day, even across hospitals.
    """
    return journeys.care_episodes(read_table(spark, data_dir, FACTS))


def hospital_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patient transfers by source and destination hospital.

    A transfer occurs when a patient's next stay begins at another hospital on the discharge date
    or the day after.
    """
    return journeys.transfers(read_table(spark, data_dir, FACTS))


def latest_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest admission and lifetime totals."""
    return journeys.latest_admissions(read_star(spark, data_dir))


def demographic_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate admissions and billing by gender, age band and blood type, with all subtotals.

    `rollup_level` is a bitmask of rolled-up columns: gender = 4, age band = 2, blood type = 1.
    """
    return demographics.demographic_slices(read_star(spark, data_dir))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per hospital and year, including non-additive subtotals.

    A null hospital or year marks a subtotal over that column. The typical error is under 1%.
    """
    return demographics.estimate_distinct_patients(read_table(spark, data_dir, FACTS))


def refresh_monthly_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a monthly summary of the facts, then refresh the months affected by the staged batch.

    One row per month and condition. The result matches a full rebuild after the load.
    """
    facts = read_table(spark, data_dir, FACTS)
    store = TableStore(spark, new_scratch_path(spark, "summary"))
    monthly_summary.build_summary(store, facts)
    new_admissions = filter_new_admissions(read_table(spark, data_dir, STAGING), facts)
    monthly_summary.refresh_summary(store, new_admissions)
    return store.read(monthly_summary.SUMMARY_TABLE)
