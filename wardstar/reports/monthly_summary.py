"""Summary table per month and condition, refreshed incrementally without rescanning the facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.dates import month_start
from wardstar.functions.measures import stay_days, total_or_zero
from wardstar.operators.incremental import add_to_totals, write_by_period
from wardstar.sources.store import Content, TableStore

SUMMARY_TABLE = "monthly_billing"
_ADDED_ADMISSIONS_TABLE = "added_admissions"
_INPUT_COLUMNS = (
    "source_admission_id",
    "admission_date",
    "discharge_date",
    "medical_condition",
    "billing_amount",
)


def build_summary(store: TableStore, facts: DataFrame) -> None:
    """Write the summary of all facts, partitioned by month."""
    summary = write_by_period(
        store, SUMMARY_TABLE, _summarize(facts, are_added=False), "month_start"
    )
    store.commit(
        replace={
            SUMMARY_TABLE: summary,
            _ADDED_ADMISSIONS_TABLE: Content(facts.select(*_INPUT_COLUMNS).schema),
        }
    )


def refresh_summary(store: TableStore, admissions: DataFrame) -> None:
    """Add admissions that arrived after `build_summary`, rewriting only the affected months.

    Added admissions are tracked in a separate table, so replaying them is idempotent.
    """
    new_rows = admissions.select(*_INPUT_COLUMNS).join(
        store.read(_ADDED_ADMISSIONS_TABLE), "source_admission_id", "left_anti"
    )
    added = store.write(_ADDED_ADMISSIONS_TABLE, new_rows)
    changes = _summarize(store.scan(added), are_added=True)
    keys = ["month_start", "medical_condition"]
    summary = add_to_totals(store, SUMMARY_TABLE, changes, keys, period="month_start")
    store.commit(
        append={_ADDED_ADMISSIONS_TABLE: added}, replace={SUMMARY_TABLE: summary}
    )


def _summarize(admissions: DataFrame, are_added: bool) -> DataFrame:
    return admissions.groupBy(
        month_start("admission_date").alias("month_start"),
        F.lower("medical_condition").alias("medical_condition"),
    ).agg(
        F.count("*").alias("admissions"),
        F.count_if(F.lit(are_added)).alias("added_admissions"),
        total_or_zero("billing_amount").alias("total_billing"),
        F.sum(stay_days()).alias("stay_days"),
    )
