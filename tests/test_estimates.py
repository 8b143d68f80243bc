"""Approximate aggregations stay within their documented error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.support import connect_duckdb, collect_sorted_rows
from wardstar.feed.queries import approx_frequent_names
from wardstar.reports.queries import (
    approx_billing_percentiles,
    approx_distinct_patients,
)
from wardstar.sqltext import load_statement


@pytest.fixture(params=["sample", "odd"])
def folder(request, sample_data, odd_tables) -> str:
    return odd_tables if request.param == "odd" else str(sample_data / "sf0.1")


def index_by_first_two_columns(rows) -> dict:
    return {row[:2]: row[2:] for row in rows}


def test_distinct_patients(spark, folder):
    exact = (
        connect_duckdb(folder)
        .execute(load_statement("exact_distinct_patients"))
        .fetchall()
    )
    exact = index_by_first_two_columns(exact)
    estimated = index_by_first_two_columns(
        collect_sorted_rows(approx_distinct_patients(spark, folder))
    )

    assert estimated.keys() == exact.keys()
    for key, (admissions, patients) in exact.items():
        assert estimated[key] == (admissions, pytest.approx(patients, rel=0.03, abs=2))


def test_billing_percentiles(spark, folder):
    sorted_amounts_sql = """
        SELECT hospital_id, list(billing_amount ORDER BY billing_amount)
        FROM fact_admissions WHERE billing_amount IS NOT NULL GROUP BY hospital_id
    """
    amounts_by_hospital = dict(
        connect_duckdb(folder).execute(sorted_amounts_sql).fetchall()
    )
    estimated = collect_sorted_rows(approx_billing_percentiles(spark, folder))

    assert [row[0] for row in estimated] == sorted(amounts_by_hospital)
    for hospital_id, count, *percentiles in estimated:
        amounts = amounts_by_hospital[hospital_id]
        assert count == len(amounts)
        for quantile, amount in zip((0.5, 0.9, 0.99), percentiles):
            assert amount in amounts
            assert bisect_right(amounts, amount) >= math.floor(
                (quantile - 0.001) * count
            )
            assert bisect_left(amounts, amount) + 1 <= math.ceil(
                (quantile + 0.001) * count
            )


def test_frequent_names(spark, folder):
    exact = (
        connect_duckdb(folder).execute(load_statement("exact_name_counts")).fetchall()
    )
    exact = index_by_first_two_columns(exact)
    estimated = index_by_first_two_columns(
        collect_sorted_rows(approx_frequent_names(spark, folder))
    )

    def get_frequent_names(min_support):
        return {
            key for key, (total, count) in exact.items() if count >= min_support * total
        }

    assert get_frequent_names(0.001) <= estimated.keys() <= get_frequent_names(0.0005)
    for key, actual in estimated.items():
        total, count = exact[key]
        assert actual == (total, pytest.approx(count, abs=0.00025 * total))
