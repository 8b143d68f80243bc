"""Edge-case tests for reports and quality checks, using data small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import day, fact_record, collect_sorted_rows, create_table_df
from wardstar.networks.identities import cluster_identities
from wardstar.quality import anomalies
from wardstar.reports import capacity, journeys, monthly_summary, periods, revenue
from wardstar.schemas import FACTS, HOSPITALS, PATIENT_FIELDS, PATIENTS
from wardstar.sources.store import TableStore


@pytest.fixture
def facts(spark):
    return lambda *records: create_table_df(spark, FACTS, records)


def test_occupancy_excludes_discharge_date(facts):
    zero_night_stays = [
        fact_record(3, 30, 30),
        fact_record(4, 30, 2),
        fact_record(5, 1, None),
    ]
    stays_df = facts(fact_record(1, 29, 33), fact_record(2, 30, 31), *zero_night_stays)
    assert collect_sorted_rows(
        capacity.nightly_occupancy(stays_df), "night_date", "occupied_beds"
    ) == [
        (date(2024, 1, 30), 1),
        (date(2024, 1, 31), 2),
        (date(2024, 2, 1), 1),
        (date(2024, 2, 2), 1),
    ]
    assert collect_sorted_rows(capacity.monthly_peaks(stays_df)) == [
        (1, date(2024, 1, 1), 3, 3 / 31, 2, date(2024, 1, 31)),
        (1, date(2024, 2, 1), 2, 2 / 29, 1, date(2024, 2, 1)),
    ]


def test_shared_rooms_ignores_overlapping_stays_of_same_patient(facts):
    stays_df = facts(
        fact_record(1, 0, 6),
        fact_record(2, 2, 8),
        fact_record(3, 5, 20, patient_id=2),
        fact_record(4, 20, 22, patient_id=3),
        fact_record(5, 0, 20, patient_id=4, room_number="0101"),
    )
    assert collect_sorted_rows(capacity.shared_rooms(stays_df)) == [
        (1, "101", 3, day(5), 2)
    ]


def test_stay_summary_counts_open_stays_as_zero_days(facts):
    stays_df = facts(
        fact_record(1, 0, None),
        fact_record(2, 0, 1),
        fact_record(3, 0, 4),
        fact_record(4, 0, 11),
    )
    assert collect_sorted_rows(capacity.stay_summary(stays_df)) == [
        ("asthma", None, 4, 1, 4.0, 2.5, 11, 0, 11)
    ]


def test_care_episodes_merge_overlapping_stays_but_not_next_day_admissions(facts):
    stays_df = facts(
        fact_record(1, 0, 9),
        fact_record(2, 1, 2),
        fact_record(3, 9, 12, hospital_id=2),
        fact_record(4, 13, None),
    )
    assert collect_sorted_rows(journeys.care_episodes(stays_df)) == [
        (1, day(0), day(12), 12, 3, 2, 300),
        (1, day(13), day(13), 0, 1, 1, 100),
    ]


def test_readmission_window_is_one_to_thirty_days_after_discharge(facts):
    stays = [
        stay
        for gap in (0, 1, 30, 31)
        for stay in (
            fact_record(gap, 0, 5, patient_id=gap, hospital_id=gap),
            fact_record(100 + gap, 5 + gap, None, patient_id=gap),
        )
    ]
    rates_df = journeys.readmission_rates(facts(*stays))
    assert collect_sorted_rows(rates_df, "hospital_id", "readmitted") == [
        (0, 0),
        (1, 1),
        (30, 1),
        (31, 0),
    ]


def test_transfer_requires_next_admission_at_another_hospital_within_one_day(facts):
    stays_df = facts(
        fact_record(1, 0, 5, hospital_id=1),
        fact_record(2, 3, 4, hospital_id=-1),
        fact_record(3, 6, 8, hospital_id=2),
        fact_record(4, 8, 9, hospital_id=2),
        fact_record(5, 11, None, hospital_id=3),
        fact_record(6, 11, 12, hospital_id=1),
    )
    assert collect_sorted_rows(journeys.transfers(stays_df)) == [(1, 2, 1, 1, 100)]


def test_billing_trend_lags_include_empty_months(facts):
    stays_df = facts(
        fact_record(1, -360, None), fact_record(2, 5, None, billing_amount=Decimal(150))
    )
    months = collect_sorted_rows(
        periods.billing_trends(stays_df).drop("date_role", "hospital_id")
    )
    assert len(months) == 13
    assert months[0] == (date(2023, 1, 1), 100, 100, None, None, None)
    assert months[-1] == (date(2024, 1, 1), 150, 150, 0, 100, 1.5)


def test_hospitals_with_equal_billing_share_a_rank(spark, facts):
    stays_df = facts(
        fact_record(1),
        fact_record(2, hospital_id=2),
        fact_record(3, hospital_id=3, billing_amount=None),
    )
    ranked_df = revenue.hospital_revenue(
        {FACTS: stays_df, HOSPITALS: create_table_df(spark, HOSPITALS, [])}
    )
    assert collect_sorted_rows(ranked_df, "revenue_rank", "total_billing") == [
        (1, 100),
        (1, 100),
        (3, 0),
    ]


def test_billing_outliers_strictly_exceed_iqr_threshold(facts):
    amounts = map(Decimal, ["1", "10", "12", "14", "16", "20", "50", "50.01"])
    stays_df = facts(
        *(
            fact_record(n, billing_amount=amount, medical_condition=None)
            for n, amount in enumerate(amounts)
        )
    )
    assert collect_sorted_rows(revenue.billing_outliers(stays_df)) == [
        (7, 1, None, Decimal("50.01"), 10, 20)
    ]


def test_double_billing_uses_latest_fact_as_final_bill(facts):
    rebilled = fact_record(2, medical_condition="ASTHMA", billing_amount=Decimal(70))
    stays_df = facts(fact_record(1), rebilled, fact_record(3, doctor_id=2))
    assert collect_sorted_rows(anomalies.find_double_billed_stays(stays_df)) == [
        (1, 1, 1, day(0), 2, 2, 170, 100)
    ]


def test_identity_clusters_include_transitive_fuzzy_matches(spark):
    identities = [
        ("Ann Lee", "F", "A+"),
        ("ANN LEE", "F", "O-"),
        ("Ann Lea", "f", "O-"),
        ("Ann Lee", "M", "B+"),
        ("An Lee", "F", "AB+"),
        ("", "F", "A+"),
        ("", "F", "A+"),
    ]
    records = (
        {"patient_id": n, **dict(zip(PATIENT_FIELDS, i))}
        for n, i in enumerate(identities)
    )
    clusters_df = cluster_identities(create_table_df(spark, PATIENTS, records))
    assert [cluster for _, cluster, _ in collect_sorted_rows(clusters_df)] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
    ]


def test_summary_refresh_is_idempotent_and_preserves_other_partitions(
    spark, facts, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    monthly_summary.build_summary(store, facts(fact_record(1, 0), fact_record(2, 40)))
    january_partition = store.tables[monthly_summary.SUMMARY_TABLE].only([day(0)])

    for _ in range(2):
        monthly_summary.refresh_summary(store, facts(fact_record(3, 45)))
    summary_df = store.read(monthly_summary.SUMMARY_TABLE)
    assert collect_sorted_rows(
        summary_df, "month_start", "admissions", "added_admissions"
    ) == [
        (date(2024, 1, 1), 1, 0),
        (date(2024, 2, 1), 2, 1),
    ]
    assert (
        store.tables[monthly_summary.SUMMARY_TABLE].only([day(0)]) == january_partition
    )
