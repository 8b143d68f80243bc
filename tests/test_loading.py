"""Tests for loading staged rows into the star schema and for warehouse maintenance."""

from decimal import Decimal
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    day,
    fact_record,
    collect_sorted_rows,
    staged,
    create_table_df,
    collect_sorted_values,
    write_table,
)
from wardstar.folders import read_table, create_scratch_warehouse
from wardstar.quality import constraints
from wardstar.quality.repair import repair
from wardstar.schemas import (
    DIMENSIONS,
    DOCTORS,
    FACTS,
    STAGING,
)
from wardstar.warehouse.facts import with_members
from wardstar.warehouse.tables import Warehouse, create_warehouse

NEW_SITE = {"hospital_latitude": Decimal(41), "hospital_longitude": Decimal(-75)}
BATCHES = [
    [staged("a")],
    [staged("a", age=40, insurance_provider="Plan Two"), staged("b", **NEW_SITE)],
    [
        staged("c", gender="MALE", doctor="JANE DAVIS ", discharge_date=day(1)),
        staged(
            "d", gender=None, doctor=" ", hospital="unknown", insurance_provider=None
        ),
        staged("e", date_of_admission=None, hospital="north", hospital_latitude=None),
        staged("f", date_of_admission=None, hospital="North", **NEW_SITE),
    ],
]


class SimulatedFailure(Exception):
    pass


def union_batches(spark) -> DataFrame:
    batch_dfs = (
        create_table_df(spark, STAGING, batch).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        for batch_id, batch in enumerate(BATCHES, start=1)
    )
    return reduce(DataFrame.union, batch_dfs)


def collect_rows_without_ids(warehouse: Warehouse) -> list:
    star = warehouse.star()
    table_dfs = [
        with_members(star[FACTS], star),
        *(star[dimension] for dimension in DIMENSIONS),
    ]
    return [
        collect_sorted_rows(df.drop(*(table.id for table in star))) for df in table_dfs
    ]


def test_create_warehouse_imports_existing_unmanaged_tables(spark, tmp_path):
    write_table(tmp_path, FACTS, [fact_record(7, admitted=0, discharged=3)])
    warehouse = create_warehouse(spark, str(tmp_path))
    assert collect_sorted_rows(warehouse.read(FACTS), FACTS.id, "length_of_stay") == [
        (7, 3)
    ]
    assert collect_sorted_values(warehouse.read(DOCTORS), DOCTORS.id) == [-1]


def test_repaired_warehouse_passes_constraint_checks(spark, odd_tables):
    warehouse = create_scratch_warehouse(spark, odd_tables)
    business_keys = set(
        collect_sorted_values(warehouse.read(FACTS), "source_admission_id")
    )
    summary_df = repair(warehouse)

    star = Warehouse(spark, warehouse.path).star()
    assert collect_sorted_values(star[FACTS], "source_admission_id") == sorted(
        business_keys
    )
    assert constraints.find_orphaned_facts(star).isEmpty()
    assert collect_sorted_values(
        constraints.find_duplicate_natural_keys(star), "key_text"
    ) == [None]
    assert dict(collect_sorted_rows(summary_df, "table_name", "rows_after")) == {
        table.name: df.count() for table, df in star.items()
    }


def test_repair_deduplicates_fact_keys_ignoring_case_and_adds_missing_unknown_member(
    spark, tmp_path
):
    business_keys = {1: "ab", 2: "AB ", 3: "cd"}
    write_table(
        tmp_path,
        FACTS,
        [
            fact_record(n, source_admission_id=k, doctor_id=n)
            for n, k in business_keys.items()
        ],
    )
    write_table(tmp_path, DOCTORS, [{"doctor_id": 1, "doctor_name": "unknown"}])
    summary_df = repair(create_warehouse(spark, str(tmp_path)))

    star = Warehouse(spark, str(tmp_path)).star()
    assert collect_sorted_rows(star[FACTS], FACTS.id, DOCTORS.id) == [(1, -1), (3, -1)]
    assert constraints.find_orphaned_facts(star).isEmpty()
    assert constraints.find_duplicate_natural_keys(star).isEmpty()
    assert collect_sorted_rows(summary_df)[0] == ("dim_doctors", 1, 1, 0, 1)
