"""SCD Type 2 history of each patient's insurer, updated per batch alongside the star schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.keys import has_patient_identity
from wardstar.operators.incremental import extend, read_current, upsert
from wardstar.operators.joins import prefilter_by_keys, filter_new_rows
from wardstar.schemas import FACTS, INSURERS, PATIENTS, UNKNOWN_NAME
from wardstar.sources.store import TableStore
from wardstar.sources.tables import Star
from wardstar.warehouse.facts import select_dated_admissions
from wardstar.warehouse.members import staged_key, stored_key

_HISTORY_TABLE = "insurer_history"
_ADMISSIONS_TABLE = "insured_admissions"
_BUSINESS_KEY = "source_admission_id"


def build_history(store: TableStore, star: Star) -> None:
    """Build the initial insurer history from the facts. Fails if the store already has one."""
    if _HISTORY_TABLE in store.tables:
        raise FileExistsError(f"there already is an insurer history in {store.path}")
    facts = star[FACTS]
    for dimension in (PATIENTS, INSURERS):
        members = star[dimension].select(dimension.id, dimension.natural_key)
        facts = facts.join(members, dimension.id, "left")
    insured_admissions = _select_insured_admissions(
        facts, stored_key(PATIENTS), stored_key(INSURERS)
    )
    admissions = store.write(_ADMISSIONS_TABLE, insured_admissions)
    history = upsert(
        store,
        _HISTORY_TABLE,
        _compute_insurer_runs(store.scan(admissions)),
        "patient_key",
    )
    store.commit(replace={_ADMISSIONS_TABLE: admissions, _HISTORY_TABLE: history})


def update_history(store: TableStore, staged: DataFrame) -> None:
    """Recompute the history of patients who have a new admission in the staged batch.

    Other patients' rows are not rewritten, and admissions that are already stored are ignored.
    """
    existing = store.read(_ADMISSIONS_TABLE)
    patient_key = F.when(has_patient_identity(), staged_key(PATIENTS))
    incoming = _select_insured_admissions(
        select_dated_admissions(staged), patient_key, staged_key(INSURERS)
    )
    written = store.write(
        _ADMISSIONS_TABLE, filter_new_rows(incoming, existing, _BUSINESS_KEY)
    )

    new_rows = store.scan(written)
    stored_rows = prefilter_by_keys(
        existing, F.col("patient_key"), new_rows.select("patient_key"), new_rows.count()
    )
    updates = _compute_insurer_runs(stored_rows.union(new_rows)).join(
        new_rows.select("patient_key").distinct(), "patient_key"
    )
    store.commit(
        replace={
            _ADMISSIONS_TABLE: extend(store, _ADMISSIONS_TABLE, written),
            _HISTORY_TABLE: upsert(store, _HISTORY_TABLE, updates, "patient_key"),
        }
    )


def read_history(store: TableStore) -> DataFrame:
    """Return one row per patient and run of consecutive admission dates with the same insurer."""
    return read_current(store, _HISTORY_TABLE, "patient_key")


def _select_insured_admissions(
    admissions: DataFrame, patient_key: Column, insurer_key: Column
) -> DataFrame:
    """Select the business key, date, and patient and insurer keys (null if empty or unknown)."""
    keys = (
        F.when(~key.isin("", UNKNOWN_NAME.lower()), key)
        for key in (patient_key, insurer_key)
    )
    insured_admissions = admissions.select(_BUSINESS_KEY, "admission_date", *keys)
    return insured_admissions.toDF(_BUSINESS_KEY, "day", "patient_key", "insurer_key")


def _compute_insurer_runs(admissions: DataFrame) -> DataFrame:
    """Collapse each patient's consecutive admissions with the same insurer into validity periods.

    Admissions are aggregated by day first, so a window partition has at most one row per day.
    """
    patient_window = Window.partitionBy("patient_key").orderBy("day")
    insurer_changed = ~F.col("insurer_key").eqNullSafe(
        F.lag("insurer_key").over(patient_window)
    )
    return (
        admissions.dropna(subset=["patient_key", "insurer_key"])
        .groupBy("patient_key", "day")
        .agg(
            F.min("insurer_key").alias("insurer_key"), F.count("*").alias("admissions")
        )
        .withColumn("changes", insurer_changed)
        .withColumn(
            "version_no", F.count_if("changes").over(patient_window).cast("int")
        )
        .groupBy("patient_key", "version_no", "insurer_key")
        .agg(F.min("day").alias("day"), F.sum("admissions").alias("admissions"))
        .select(
            "patient_key",
            "version_no",
            "insurer_key",
            F.col("day").alias("valid_from"),
            F.lead("day").over(patient_window).alias("valid_to"),
            "admissions",
        )
    )
