"""Streaming jobs for raw feed lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardstar.feed.cleaning import clean_fields, clean_complete_lines, missing_count
from wardstar.feed.widths import is_too_wide
from wardstar.functions.dates import month_start
from wardstar.functions.keys import admission_key, hospital_key
from wardstar.operators.incremental import add_to_totals
from wardstar.schemas import FIELD_NAMES, RAW, TOTAL
from wardstar.sources.scratch import materialize
from wardstar.sources.store import Content, TableStore
from wardstar.streaming.sink import Changes, to_tables
from wardstar.streaming.source import first_sightings

ACCEPTED_TABLE = "accepted_lines"
QUARANTINED_TABLE = "quarantined_lines"
ROUTE_COUNTS_TABLE = "route_counts"
MONTHLY_REVENUE_TABLE = "monthly_revenue"
_STORED_KEYS_TABLE = "stored_keys"

_ROUTES = ("accepted", "incomplete", "too_wide")


def route_lines(lines: DataFrame, path: str) -> DataStreamWriter:
    """Route lines to `ACCEPTED_TABLE` or `QUARANTINED_TABLE` and update `ROUTE_COUNTS_TABLE`.

    Accepted lines have typed columns. Quarantined lines retain their original `cells`, with the
    rejection reason in `route`.
    """
    rejection_reason = F.when(is_too_wide(), "too_wide").when(
        missing_count() > 0, "incomplete"
    )
    routed_lines = (
        clean_fields(lines.withColumn("cells", F.struct(*FIELD_NAMES)))
        .withColumn("route", rejection_reason.otherwise("accepted"))
        .select(
            *RAW.columns,
            hospital_key(F.col("hospital")).alias("hospital_key"),
            "route",
            F.when(F.col("route") != "accepted", F.col("cells")).alias("cells"),
        )
    )
    return to_tables(routed_lines, path, _write_routed_lines)


def keep_revenue_current(
    lines: DataFrame, path: str, facts: DataFrame
) -> DataStreamWriter:
    """Maintain `MONTHLY_REVENUE_TABLE` per hospital from deduplicated admissions not in `facts`.

    `facts` is read only on the job's first start. Each micro-batch looks up its keys in the
    streaming state and rewrites only the affected months.
    """
    store = TableStore(lines.sparkSession, path)
    if _STORED_KEYS_TABLE not in store.tables:
        store.publish(_STORED_KEYS_TABLE, facts.select("source_admission_id"))
    admissions = clean_complete_lines(lines).select(
        admission_key().alias("source_admission_id"),
        hospital_key(F.col("hospital")).alias("hospital_key"),
        month_start("date_of_admission").alias("month_start"),
        "billing_amount",
    )
    return to_tables(
        first_sightings(admissions, store.tables[_STORED_KEYS_TABLE]),
        path,
        _add_revenue,
    )


def _write_routed_lines(store: TableStore, routed_lines: DataFrame) -> Changes:
    """Write both outputs in one pass, so each line is cleaned once and goes to exactly one."""
    written = store.write("routed_lines", routed_lines, slice_by=F.col("route"))
    increments = store.scan(written).selectExpr(
        "batch_id",
        "hospital_key",
        "1L AS lines_read",
        *(f"bigint(route = '{route}') AS {route}" for route in _ROUTES),
    )
    counts = add_to_totals(
        store, ROUTE_COUNTS_TABLE, increments, ["batch_id", "hospital_key"]
    )
    accepted = written.only(["accepted"])
    outputs = {
        ACCEPTED_TABLE: Content(
            routed_lines.select(*RAW.columns).schema, accepted.folders
        ),
        QUARANTINED_TABLE: Content(
            routed_lines.drop(*FIELD_NAMES).schema, (written - accepted).folders
        ),
    }
    return Changes(append=outputs, replace={ROUTE_COUNTS_TABLE: counts})


def _add_revenue(store: TableStore, admissions: DataFrame) -> Changes:
    group_keys = ["hospital_key", "month_start"]
    revenue = admissions.groupBy(*group_keys).agg(
        F.count("*").alias("admissions"),
        F.sum("billing_amount").cast(TOTAL).alias("total_billing"),
    )
    revenue = materialize(revenue, "revenue")
    totals = add_to_totals(
        store, MONTHLY_REVENUE_TABLE, revenue, group_keys, period="month_start"
    )
    return Changes(replace={MONTHLY_REVENUE_TABLE: totals})
