"""Test the task and I/O costs of large loads using small tables of synthetic admissions."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    cells,
    fact_record,
    feed,
    measured,
    collect_sorted_rows,
    staged,
    collect_star_rows,
    create_table_df,
    collect_sorted_values,
)
from wardstar.operators import joins
from wardstar.plans import lenient
from wardstar.schemas import FACTS, LOADED_ROWS, STAGING
from wardstar.warehouse import facts, publishing
from wardstar.warehouse.tables import Warehouse

LINE_COUNT = 10_000


@pytest.fixture
def lines(spread_out, monkeypatch):
    """Return two batches whose key, patient and doctor counts exceed the broadcast threshold."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 100)
    generated_cols = {
        "line_id": F.col("id"),
        "batch_id": F.col("id") % 2 + 1,
        "received_at": F.lit(None).cast("timestamp_ntz"),
        "patient_name": F.expr("'Ann Lee ' || id % 500"),
        "doctor": F.expr("'Ode Ruel ' || id % 500"),
        "room_number": F.col("id").cast("string"),
    }
    default_cols = {name: F.lit(value) for name, value in cells().items()}
    return (
        spread_out.range(LINE_COUNT, numPartitions=2)
        .withColumns(default_cols | generated_cols)
        .drop("id")
    )


def test_lenient_load_stays_within_shuffle_and_write_budget(
    spark, lines, warehouse_path
):
    with measured(spark) as metrics:
        outcomes = collect_sorted_rows(
            lenient.load_leniently(lines, warehouse_path), "staged", "inserted"
        )
    assert outcomes == [(LINE_COUNT // 2, LINE_COUNT // 2)] * 2
    assert metrics["shuffled"] + metrics["written"] < 700 * LINE_COUNT


@pytest.mark.parametrize("load", [lenient.load_leniently])
def test_duplicate_prefilter_does_not_change_results(
    spread_out, tmp_path, monkeypatch, load
):
    unique_rows = [
        cells(room_number=f"R{n}", patient_name=f"Ann Lee {n % 7}") for n in range(20)
    ]
    raw_df = feed(
        spread_out,
        [
            *unique_rows[:15],
            cells(),
            cells(),
            cells(age="40"),
            cells(age=None),
            cells(medication=None),
        ],
        [
            *unique_rows,
            cells(room_number="7"),
            cells(room_number="7", medication="Other"),
        ],
        [*unique_rows, cells(room_number="8" * 60)],
        [cells(date_of_admission=None), cells(doctor=None)],
        [*unique_rows[10:], cells(age="30")],
    )

    def load_and_collect(path: str) -> tuple:
        outcomes = collect_sorted_rows(load(raw_df, path))
        warehouse = Warehouse(spread_out, path)
        assert warehouse.store.read(LOADED_ROWS.name).columns == LOADED_ROWS.columns
        return (
            outcomes,
            collect_star_rows(warehouse),
            collect_sorted_rows(warehouse.read(LOADED_ROWS)),
        )

    expected = load_and_collect(f"{tmp_path}/whole")
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 5)
    assert load_and_collect(f"{tmp_path}/sifted") == expected


@pytest.mark.parametrize("words, least_lone", [(1, 0), (100, 1_700)])
def test_duplicate_prefilter_has_no_false_negatives_even_when_saturated(
    spread_out, monkeypatch, words, least_lone
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", words)
    key = F.expr("CASE WHEN id >= 1000 THEN id WHEN id >= 2 THEN id div 2 END")
    unique, candidates = joins.split_duplicate_candidates(
        spread_out.range(3_000), [key], 3_000
    )
    unique = collect_sorted_values(unique, "id")
    candidates = collect_sorted_values(candidates, "id")
    assert sorted(unique + candidates) == list(range(3_000))
    assert candidates[:1_000] == list(range(1_000)) and len(unique) >= least_lone


def test_business_keys_of_any_format_get_distinct_ids_in_sort_order(spark):
    digest = "61" * 32
    keys = ["", "61", "a" * 32, "ab" * 32, "AB" * 32, "ff" * 32, f"{digest}\n", "é"]
    staging_df = create_table_df(spark, STAGING, map(staged, [*keys, digest]))
    existing_df = create_table_df(
        spark, FACTS, [fact_record(1, source_admission_id=digest)]
    )
    ids_df = facts.assign_admission_ids(
        staging_df.withColumn("batch_id", F.lit(1)), existing_df, 1
    )
    assert collect_sorted_rows(ids_df, FACTS.id, STAGING.id) == list(
        enumerate(sorted(keys), start=2)
    )


def test_control_totals_shuffle_business_keys_once(spread_out):
    tables = {
        table: create_table_df(spread_out, table, [])
        for table in publishing.PUBLISHED_TABLES
    }
    business_key = F.sha2(F.col("id").cast("string"), 256)
    for table, row_count, row in [
        (FACTS, LINE_COUNT, fact_record(1)),
        (STAGING, 10, staged("a")),
    ]:
        df = spread_out.range(row_count).crossJoin(
            F.broadcast(create_table_df(spread_out, table, [row]))
        )
        tables[table] = df.withColumns(
            {STAGING.id: business_key, "length_of_stay": F.lit(3)}
        )
    with measured(spread_out) as metrics:
        totals = publishing.compute_control_totals(tables).filter("linked_facts > 0")
        totals = collect_sorted_rows(totals, "table_name", "linked_facts", "stay_days")
    assert totals == [(FACTS.name, LINE_COUNT, 3 * LINE_COUNT), (STAGING.name, 10, 30)]
    assert metrics["shuffled"] < 64 * LINE_COUNT
