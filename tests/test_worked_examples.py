"""Test jobs on a small synthetic dataset against manually calculated results."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    cells,
    day,
    fact_record,
    raw_records,
    collect_sorted_rows,
    staged,
    create_table_df,
    write_table,
)
from wardstar.folders import read_star
from wardstar.jobs import discover_jobs
from wardstar.schemas import DOCTORS, FACTS, HOSPITALS, INSURERS, PATIENTS, RAW, STAGING
from wardstar.sources.store import TableStore
from wardstar.warehouse import insurer_history

DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
BILLING_AMOUNT = Decimal("1200.50")

KEY_TEXT = b"John Smith|2024-01-05|Jane Davis|City Hospital|Asthma|1200.5|101"
KEY = hashlib.sha256(KEY_TEXT).hexdigest()

DIMENSION_ROWS = {
    PATIENTS: [(1, "Ann_F_a+", "Ann", "F", "a+"), (2, "Bo_M_B-", "Bo", "M", "B-")],
    DOCTORS: [(1, "jane davis "), (2, "Ode Ruel"), (3, "JANE DAVIS")],
    HOSPITALS: [
        (1, "City Hospital", 25, -70),
        (2, "West", 40, -101),
        (3, "Idle", 48, -100),
    ],
    INSURERS: [(1, "Plan One"), (2, "Plan Two")],
}

# Day 0 is 1 January 2024. Patient 9 and insurer 9 have no matching dimension row.
EXISTING_FACTS = [
    fact_record(
        1, -2, 1, age_at_admission=40, source_admission_id=KEY, medication="Aspirin"
    ),
    fact_record(
        2,
        30,
        32,
        age_at_admission=40,
        doctor_id=2,
        insurance_id=2,
        billing_amount=Decimal(300),
    ),
    fact_record(
        3, 30, None, age_at_admission=17, billing_amount=None, medical_condition=None
    ),
    fact_record(
        4, 1, 0, patient_id=9, hospital_id=2, insurance_id=9, billing_amount=None
    ),
    fact_record(5, 0, 2, patient_id=-1, doctor_id=-1, age_at_admission=None),
]

STAGED_RECORDS = [
    staged(
        KEY, age=41, discharge_date=day(1), medication="ASPIRIN ", admission_type=None
    ),
    staged(
        "key5",
        age=None,
        discharge_date=day(2),
        insurance_provider=" ",
        test_results=None,
    ),
    staged(
        "new",
        date_of_admission=None,
        patient_name="",
        gender=None,
        doctor="\t",
        hospital="",
    ),
]

# Both batches arrive on 1 February 2024.
LINES_BY_BATCH = {
    1: [
        cells(),
        cells(age="41", doctor="jane DAVIS"),
        cells(age="old"),
        cells(
            hospital="CITY HOSPITAL ",
            hospital_latitude="40.1",
            date_of_admission="02-02-24",
        ),
    ],
    2: [
        cells(discharge_date="07-01-24"),
        cells(medication="Other", age="N/A"),
        cells(hospital=" ", billing_amount="10", date_of_admission="31-12-22"),
        cells(hospital_latitude="1", hospital_longitude=None, doctor="Dr."),
    ],
}

EXPECTED = {
    ("calendar_dimension", "day_no IN (1, 30)"): [
        (day(-2), 2023, 4, 12, 30, DECEMBER, 6),
        (day(0), 2024, 1, 1, 1, JANUARY, 1),
        (day(29), 2024, 1, 1, 30, JANUARY, 2),
        (day(31), 2024, 1, 2, 1, FEBRUARY, 4),
    ],
    ("billing_by_period", "grain IN ('month', 'quarter')"): [
        ("admission", "month", DECEMBER, 1, 1, 100),
        ("admission", "month", JANUARY, 4, 2, 400),
        ("admission", "quarter", date(2023, 10, 1), 1, 1, 100),
        ("admission", "quarter", JANUARY, 4, 2, 400),
        ("discharge", "month", JANUARY, 3, 2, 200),
        ("discharge", "month", FEBRUARY, 1, 1, 300),
        ("discharge", "quarter", JANUARY, 4, 3, 500),
    ],
    ("patient_flow", "true"): [
        (1, DECEMBER, 1, 0, 1, 1),
        (1, JANUARY, 3, 2, 1, 2),
        (1, FEBRUARY, 0, 1, -1, 1),
        (2, JANUARY, 1, 1, 0, 0),
    ],
    ("hospital_geo_metrics", "true"): [
        (1, "City Hospital", 25, -70, 4, 1, 500, 7),
        (3, "Idle", 48, -100, 0, 0, 0, 0),
    ],
    ("payer_mix", "true"): [
        (1, 2023, 1, "Plan One", 1, 100, 1, 1),
        (1, 2024, 1, "Plan One", 2, 100, 2 / 3, 0.25),
        (1, 2024, 2, "Plan Two", 1, 300, 1 / 3, 0.75),
        (2, 2024, 9, None, 1, 0, 1, None),
    ],
    ("top_doctors_by_hospital", "true"): [
        (1, 1, 2, "Ode Ruel", 1, 300, 2),
        (1, 2, 1, "jane davis ", 2, 100, 1.5),
        (2, 1, 1, "jane davis ", 1, 0, 0),
    ],
    ("latest_per_patient", "true"): [
        (1, "Ann", 2, day(30), 1, "Asthma", 0, 3, 400),
        (9, None, 4, day(1), 2, "Asthma", None, 1, None),
    ],
    ("demographic_slices", "rollup_level IN (0, 3, 7)"): [
        (0, "f", "0-17", "A+", 1, None),
        (0, "f", "40-64", "A+", 2, 400),
        (0, "unknown", "40-64", "UNKNOWN", 1, None),
        (0, "unknown", "unknown", "UNKNOWN", 1, 100),
        (3, "f", None, None, 3, 400),
        (3, "unknown", None, None, 2, 100),
        (7, None, None, None, 5, 500),
    ],
    ("unknown_member_rates", "unknown_admissions > 0"): [
        (JANUARY, "dim_doctors", 4, 1, 100, 0.25),
        (JANUARY, "dim_patients", 4, 1, 100, 0.25),
    ],
    ("patient_age_anomalies", "true"): [(1, 3, 1983, 2007, 1)],
    ("check_not_null", "true"): [
        ("key5", "insurance_provider", "no_member"),
        ("new", "date_of_admission", "no_fact"),
        ("new", "gender", "no_patient"),
        ("new", "hospital", "no_member"),
    ],
    ("ignored_corrections", "true"): [
        (1, "age", "40", "41"),
        (1, "test_results", None, "Normal"),
        (5, "admission_type", None, "Urgent"),
        (5, "insurance_provider", "Plan One", "Unknown"),
        (5, "medication", None, "Aspirin"),
    ],
    ("resolve_age_conflicts", "true"): [(1, 1, KEY, 41, 45, 2, 3)],
    ("resolve_hospital_coordinates", "true"): [
        ("city hospital", 7, 2, Decimal("40.1"), Decimal("-74.25"), 1)
    ],
    ("check_key_conflicts", "true"): [(2, KEY, 2, "age,discharge_date,medication")],
    ("feed_column_profile", "field_name IN ('age', 'doctor')"): [
        (1, "age", 0, 1, 0, 3, 2, 3),
        (1, "doctor", 0, 0, 0, 4, 1, 14),
        (2, "age", 1, 0, 0, 3, 1, 3),
        (2, "doctor", 0, 0, 1, 3, 1, 14),
    ],
    ("name_spelling_variants", "true"): [
        ("doctor", "jane davis", 7, 2, "Dr. Jane Davis", 1),
        ("hospital", "city hospital", 7, 2, "City Hospital", 1),
        ("insurance_provider", "plan one", 8, 1, "Plan One", 1),
    ],
    ("feed_hospital_revenue", "true"): [
        ("city hospital", 2, 2 * BILLING_AMOUNT, 4),
        ("unknown", 1, 10, 374),
    ],
    ("reconcile_feed_to_warehouse", "true"): [
        (date(2022, 12, 1), 0, 1, 0, 10),
        (DECEMBER, 1, 0, 0, 0),
        (JANUARY, 0, 0, 4, 0),
        (FEBRUARY, 0, 1, 0, BILLING_AMOUNT),
    ],
    ("late_arrival_profile", "true"): [
        (1, "0-30", 1, 0, 27),
        (1, "future", 1, 0, -1),
        (2, "0-30", 1, 1, 27),
        (2, "over 365", 1, 0, 397),
    ],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("worked")
    for dimension, members in DIMENSION_ROWS.items():
        rows = [dimension.unknown_member, *members]
        write_table(
            data_dir, dimension, (dict(zip(dimension.columns, row)) for row in rows)
        )
    write_table(data_dir, FACTS, EXISTING_FACTS)
    write_table(data_dir, STAGING, STAGED_RECORDS)
    write_table(data_dir, RAW, raw_records(LINES_BY_BATCH))
    return str(data_dir)


@pytest.mark.parametrize(("job", "shown"), EXPECTED, ids=[job for job, _ in EXPECTED])
def test_job_returns_expected_rows(spark, tables, job, shown):
    assert (
        collect_sorted_rows(discover_jobs()[job](spark, tables).filter(shown))
        == EXPECTED[job, shown]
    )


def test_scorecard_derives_expected_values_from_hospital_case_mix(spark, tmp_path):
    facts = [
        fact_record(1, 0, 2, patient_id=1),
        fact_record(
            2,
            0,
            6,
            patient_id=2,
            hospital_id=2,
            medical_condition="ASTHMA",
            billing_amount=None,
        ),
        fact_record(3, 9, 19, patient_id=2, hospital_id=2, medical_condition=None),
        fact_record(4, 0, 50, patient_id=-1),
    ]
    write_table(tmp_path, FACTS, facts)
    assert collect_sorted_rows(
        discover_jobs()["case_mix_scorecard"](spark, str(tmp_path))
    ) == [
        (1, 2024, 1, 2, 4, 100, 100, 0, 0.5),
        (2, 2024, 2, 16, 14, 100, 100, 1, 0.5),
    ]


def test_late_admission_splits_insurer_history_interval_idempotently(
    spark, tables, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    insurer_history.build_history(store, read_star(spark, tables))
    initial_history = insurer_history.read_history(store)

    patient_fields = {
        "patient_name": "ANN",
        "gender": "F",
        "insurance_provider": "Plan Two ",
    }
    batch = create_table_df(
        spark,
        STAGING,
        [staged("late", **patient_fields), staged("key2", **patient_fields)],
    )
    for _ in range(2):
        insurer_history.update_history(store, batch)
    assert collect_sorted_rows(insurer_history.read_history(store)) == [
        ("ann_f_a+", 1, "plan one", day(-2), day(4), 1),
        ("ann_f_a+", 2, "plan two", day(4), day(30), 1),
        ("ann_f_a+", 3, "plan one", day(30), None, 2),
    ]
    assert collect_sorted_rows(initial_history) == [
        ("ann_f_a+", 1, "plan one", day(-2), None, 3)
    ]
