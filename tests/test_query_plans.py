"""Test the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from tests.support import physical_plan
from wardstar.feed import arrivals, cleaning, profiles
from wardstar.folders import read_table
from wardstar.reports import capacity, journeys, periods
from wardstar.schemas import FACTS, RAW


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("table", "job", "scans", "shuffles"),
    [
        (RAW, cleaning.incomplete_lines, 1, 0),
        (RAW, cleaning.clean_admissions, 1, 1),
        (RAW, arrivals.hospital_revenue, 1, 2),
        (FACTS, periods.billing_by_period, 1, 2),
        (FACTS, periods.billing_trends, 1, 2),
        (FACTS, capacity.stay_summary, 1, 2),
        (FACTS, capacity.monthly_peaks, 1, 2),
        (FACTS, journeys.care_episodes, 1, 2),
    ],
)
def test_plan_has_expected_scan_and_shuffle_counts(
    spread_out, odd_tables, table, job, scans, shuffles
):
    plan = physical_plan(job(read_table(spread_out, odd_tables, table)))
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (scans, shuffles)
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize("job", [cleaning.clean_admissions, arrivals.lateness])
def test_cleaning_expressions_appear_in_single_plan_node(spark, odd_tables, job):
    plan = physical_plan(job(read_table(spark, odd_tables, RAW)))
    assert sum("initcap" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize("job", [cleaning.clean_admissions, profiles.column_profile])
def test_codegen_methods_stay_below_jit_size_limit(spark, odd_tables, job):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    generated_code = physical_plan(
        job(read_table(session, odd_tables, RAW)), mode="codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8_000


def test_reports_use_column_pruning_and_predicate_pushdown(spark, odd_tables):
    plan = physical_plan(capacity.shared_rooms(read_table(spark, odd_tables, FACTS)))
    assert re.search(r"PushedFilters: .*Not\(EqualTo\(patient_id,-1\)\)", plan)
    assert not re.search("ReadSchema: .*(source_admission_id|billing_amount)", plan)
