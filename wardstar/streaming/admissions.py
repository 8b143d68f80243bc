"""Streaming jobs for staged rows and facts, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardstar.functions.dates import month_start
from wardstar.functions.keys import has_patient_identity, match_key, patient_source_id
from wardstar.functions.measures import is_discharged, has_known_members
from wardstar.operators.asof import with_nearest_event
from wardstar.operators.incremental import (
    add_to_totals,
    extend_by_period,
    read_current,
    upsert,
    write_by_period,
)
from wardstar.operators.joins import prefilter_by_keys
from wardstar.reports.capacity import nightly_occupancy
from wardstar.reports.journeys import READMISSION_DAYS
from wardstar.schemas import FACTS, HOSPITALS, PATIENT_FIELDS, UNKNOWN_ID
from wardstar.sources.scratch import materialize, materialize_with_count
from wardstar.sources.store import TableStore
from wardstar.sources.tables import Star
from wardstar.streaming.sink import Changes, to_tables
from wardstar.streaming.source import first_sightings
from wardstar.warehouse.facts import select_dated_admissions
from wardstar.warehouse.members import get_lowest_member_ids, staged_key
from wardstar.warehouse.patients import latest_visit_ordering

NIGHTS_TABLE = "nights"
ALERT_LOG_TABLE = "readmission_alerts"
_PATIENTS_TABLE = "current_patients"
_STORED_KEYS_TABLE = "stored_keys"
_EVENTS_TABLE = "events"

# Upper bound on the calendar months between two dates at most `READMISSION_DAYS` apart.
_READMISSION_WINDOW_MONTHS = READMISSION_DAYS // 28 + 1

ALERT_INPUT_COLUMNS = ("admission_id", "patient_id", "admission_date", "discharge_date")


def keep_patients_current(staged: DataFrame, path: str) -> DataStreamWriter:
    """Maintain each patient's visit count and attributes as of their latest visit.

    The running aggregate is held in Spark's streaming state, so each micro-batch reads and
    upserts only the patients it contains.
    """
    last_admission = F.col("date_of_admission").alias("last_admission_date")
    visit = F.struct(*PATIENT_FIELDS, "age", last_admission)
    patients = (
        staged.filter(has_patient_identity())
        .groupBy(match_key(patient_source_id()).alias("patient_key"))
        .agg(
            F.min_by(visit, latest_visit_ordering()).alias("visit"),
            F.count("*").alias("admissions"),
        )
        .select("patient_key", "visit.*", "admissions")
    )

    def upsert_patients(store: TableStore, updates: DataFrame) -> Changes:
        return Changes(
            replace={
                _PATIENTS_TABLE: upsert(store, _PATIENTS_TABLE, updates, "patient_key")
            }
        )

    return to_tables(patients, path, upsert_patients)


def current_patients(store: TableStore) -> DataFrame:
    """Read the patient table maintained by `keep_patients_current`."""
    return read_current(store, _PATIENTS_TABLE, "patient_key")


def keep_occupancy_current(
    staged: DataFrame, path: str, star: Star
) -> DataStreamWriter:
    """Maintain `NIGHTS_TABLE`: total occupied beds, and the beds added by new admissions.

    Occupancy and keys for existing facts come from a single snapshot taken on the job's first
    start, so a stay that is loaded later is still counted once when it arrives on the stream.
    Each micro-batch rewrites only the affected months.
    """
    store = TableStore(staged.sparkSession, path)
    if NIGHTS_TABLE not in store.tables:
        stored_keys = store.write(
            _STORED_KEYS_TABLE, star[FACTS].select("source_admission_id")
        )
        nights = write_by_period(
            store,
            NIGHTS_TABLE,
            _aggregate_nights(star[FACTS], are_added=False),
            "month",
        )
        store.commit(replace={_STORED_KEYS_TABLE: stored_keys, NIGHTS_TABLE: nights})

    def update_occupancy(store: TableStore, stays: DataFrame) -> Changes:
        stays = stays.join(
            get_lowest_member_ids(star[HOSPITALS], HOSPITALS), "match_key", "left"
        )
        added_nights = _aggregate_nights(
            stays.fillna(UNKNOWN_ID, "hospital_id"), are_added=True
        )
        group_keys = ["hospital_id", "night_date", "month"]
        nights = add_to_totals(
            store,
            NIGHTS_TABLE,
            materialize(added_nights, "nights"),
            group_keys,
            period="month",
        )
        return Changes(replace={NIGHTS_TABLE: nights})

    stays = select_dated_admissions(staged).select(
        "source_admission_id", staged_key(HOSPITALS), "admission_date", "discharge_date"
    )
    return to_tables(
        first_sightings(stays, store.tables[_STORED_KEYS_TABLE]), path, update_occupancy
    )


def read_updated_nights(store: TableStore) -> DataFrame:
    """Read the `NIGHTS_TABLE` rows to which `keep_occupancy_current` added at least one bed."""
    return store.read(NIGHTS_TABLE).filter(F.col("added_beds") > 0).drop("month")


def raise_alerts(facts: DataFrame, path: str) -> DataStreamWriter:
    """Upsert readmissions into `ALERT_LOG_TABLE` when detected or matched to a closer discharge."""
    discharge_date = F.when(is_discharged(), F.col("discharge_date"))
    event_dates = F.create_map(
        F.lit(False), "admission_date", F.lit(True), discharge_date
    )
    events = (
        facts.filter(has_known_members("patient_id"))
        .select(
            "admission_id",
            "patient_id",
            F.explode(event_dates).alias("is_discharge", "day"),
        )
        .filter(F.isnotnull("day"))
        .withColumn("month", F.year("day") * 12 + F.month("day"))
    )
    return to_tables(events, path, _update_alerts)


def read_current_alerts(store: TableStore) -> DataFrame:
    """Return one row per readmission, with the closest prior discharge seen by `raise_alerts`."""
    return read_current(store, ALERT_LOG_TABLE, "admission_id")


def _aggregate_nights(stays: DataFrame, are_added: bool) -> DataFrame:
    return nightly_occupancy(stays).select(
        "hospital_id",
        "night_date",
        month_start("night_date").alias("month"),
        (F.col("occupied_beds") * int(are_added)).alias("added_beds"),
        "occupied_beds",
    )


def _update_alerts(store: TableStore, events: DataFrame) -> Changes:
    """Append a micro-batch to the event history and upsert the resulting alerts.

    The history is a table because one patient's events could be too large for a state store value.
    It is partitioned by month, and only months within the new events' readmission window are read.
    """
    new_events, event_count = materialize_with_count(events, "events")
    written = store.write(
        _EVENTS_TABLE, new_events.hint("rebalance", "month"), slice_by=F.col("month")
    )
    month_offsets = range(-_READMISSION_WINDOW_MONTHS, _READMISSION_WINDOW_MONTHS + 1)
    months = {
        int(month) + offset for month in written.slices for offset in month_offsets
    }
    stored_events = store.scan(store.content(_EVENTS_TABLE, events.schema).only(months))
    stored_events = prefilter_by_keys(
        stored_events, F.col("patient_id"), new_events.select("patient_id"), event_count
    )
    combined_events = new_events.selectExpr("*", "true AS is_new").union(
        stored_events.selectExpr("*", "false")
    )
    return Changes(
        replace={
            ALERT_LOG_TABLE: upsert(
                store,
                ALERT_LOG_TABLE,
                _find_new_readmissions(combined_events),
                "admission_id",
            ),
            _EVENTS_TABLE: extend_by_period(store, _EVENTS_TABLE, written, "month"),
        }
    )


def _find_new_readmissions(events: DataFrame) -> DataFrame:
    """Return readmissions whose admission or closest prior discharge is flagged `is_new`."""
    admissions = events.filter("NOT is_discharge")
    discharges = (
        events.filter("is_discharge")
        .groupBy("patient_id", "day")
        .agg(
            F.min("admission_id").alias("id"),
            F.min_by("is_new", "admission_id").alias("is_new"),
        )
    )
    visits = admissions.select("patient_id", "day").distinct()
    prior_discharges = with_nearest_event(
        visits, discharges, "patient_id", READMISSION_DAYS, "back"
    )
    return (
        admissions.join(
            prior_discharges.filter(F.isnotnull("event")), ["patient_id", "day"]
        )
        .filter(F.col("is_new") | F.col("event.is_new"))
        .select(
            "admission_id",
            "patient_id",
            F.col("day").alias("admission_date"),
            F.col("event.id").alias("prior_admission_id"),
            F.datediff("day", "event.day").alias("gap_days"),
        )
    )
