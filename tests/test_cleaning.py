"""Cleaning matches hand-computed cases and the standard library. Malformed values are synthetic."""

import hashlib
import random
import re
from datetime import date, datetime
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

import pytest

from tests.odd_tables import BASE_KEY
from tests.support import (
    cells,
    feed,
    create_df,
    collect_sorted_rows,
    collect_sorted_values,
)
from wardstar.feed import audit
from wardstar.feed.cleaning import clean_admissions, clean_fields, incomplete_lines
from wardstar.functions.text import MISSING_MARKERS

CLEANING_CASES = {
    "patient_name": {
        "\tdR.mary-jANE o'neil": "Mary-Jane O'Neil",
        "Mrs. ann lee": "Mrs. Ann Lee",
        "Dr ann": "Dr Ann",
        "Dr. Mr. ann": "Mr. Ann",
        "MR.\N{EM SPACE} élan  3rd": "Élan  3Rd",
        "Dr.": "",
        "None": None,
    },
    "hospital": {
        " St. mary\N{NO-BREAK SPACE}": "St. mary",
        "a \n b": "a \n b",
        " N/A": "N/A",
        "  ": "",
        **dict.fromkeys([None, *MISSING_MARKERS]),
    },
    "age": {
        "45.0": 45,
        "45.6": 45,
        "45.99999999999999999999999999999999": 45,
        "-3.9": -3,
        "4.5e1": 45,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "old": None,
        "٤٥": None,
    },
    "billing_amount": {
        "$ 1,200.50": Decimal("1200.50"),
        "-1200.5": Decimal("1200.50"),
        "2.675": Decimal("2.68"),
        "1e-999999999": Decimal(0),
        "1e999999999": None,
        "9999999999.995": None,
        "12d": None,
        "Infinity": None,
        "(812.40)": None,
    },
    "date_of_admission": {
        "01-01-68": date(2068, 1, 1),
        "01-01-69": date(1969, 1, 1),
        " 5-1-24\n": date(2024, 1, 5),
        "29-02-00": date(2000, 2, 29),
        "31-02-24": None,
        "05-01-2024": None,
        "05-01-4": None,
    },
}


def clean_cell_values(spark, field: str, raw_values) -> dict:
    df = create_df(
        spark, f"cell string, {field} string", [(value, value) for value in raw_values]
    )
    return dict(clean_fields(df).select("cell", field).collect())


def random_texts(fragments: list[str], longest: int) -> set[str]:
    rng = random.Random(1)
    return {
        "".join(rng.choices(fragments, k=rng.randint(1, longest))) for _ in range(4_000)
    }


@pytest.mark.parametrize("field", CLEANING_CASES)
def test_cleaned_fields_match_expected_values(spark, field):
    assert (
        clean_cell_values(spark, field, CLEANING_CASES[field]) == CLEANING_CASES[field]
    )


def test_name_casing_matches_python_title_case(spark):
    texts = random_texts(
        [*"abZ'-.3éØжЖミ \t\xa0", "Dr.", "mR.", "Ann", " Lee"], longest=7
    )
    expected = {
        text: re.sub(r"(?i)^[md]r\.\s*", "", text.strip()).title() for text in texts
    }
    assert clean_cell_values(spark, "doctor", texts) == expected


@pytest.mark.parametrize(
    ("field", "step", "rounding", "limit"),
    [
        ("age", "1", ROUND_DOWN, 2**31),
        ("billing_amount", "0.01", ROUND_HALF_UP, 10**10),
        ("hospital_latitude", "0.000001", ROUND_HALF_UP, 10**6),
    ],
)
def test_number_parsing_matches_python_decimal(spark, field, step, rounding, limit):
    def expected(text):
        try:
            number = Decimal(text).quantize(Decimal(step), rounding)
        except ArithmeticError:
            return None
        number = abs(number) if field == "billing_amount" else number
        return number if abs(number) < limit else None

    texts = random_texts([*"00145599.-+eE ", "999", "000"], longest=7)
    assert clean_cell_values(spark, field, texts) == {
        text: expected(text) for text in texts
    }


def test_date_parsing_matches_strptime(spark):
    def expected(text):
        try:
            return datetime.strptime(text, "%d-%m-%y").date()
        except ValueError:
            return None

    parts = ["0", "00", "1", "02", "12", "13", "29", "31", "68", "69", "100"]
    texts = [f"{d}-{m}-{y}" for d in parts for m in parts for y in parts]
    assert clean_cell_values(spark, "discharge_date", texts) == {
        text: expected(text) for text in texts
    }


def test_business_key_is_stable(spark):
    amounts = {
        "-1200.5": "1200.5",
        "1200": "1200.0",
        "12000000": "12000000.0",
        "7.05": "7.05",
    }
    cleaned_df = clean_admissions(
        feed(spark, [cells(billing_amount=amount) for amount in amounts])
    )
    key_template = "John Smith|2024-01-05|Jane Davis|City Hospital|Asthma|{}|101"
    hash_inputs = map(key_template.format, amounts.values())
    expected = sorted(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs)
    assert BASE_KEY in expected
    assert collect_sorted_values(cleaned_df, "source_admission_id") == expected


@pytest.fixture
def repeats(spark):
    first_batch = [
        cells(),
        cells(patient_name="JOHN SMITH"),
        cells(age="41"),
        cells(age="old"),
        cells(age="50", room_number="102"),
        cells(discharge_date="", doctor="N/A"),
    ]
    return feed(spark, first_batch, [cells()])


def test_deduplicates_within_batch_and_keeps_min_age(repeats):
    assert collect_sorted_rows(
        clean_admissions(repeats), "batch_id", "room_number", "age"
    ) == [
        (1, "101", 41),
        (1, "102", 50),
        (2, "101", 45),
    ]


def test_audit_classifies_every_line(repeats):
    assert collect_sorted_rows(audit.count_line_outcomes(repeats)) == [
        (1, 6, 1, 1, 2, 2),
        (2, 1, 0, 0, 0, 1),
    ]
    assert collect_sorted_rows(
        audit.classify_lines(repeats), "line_id", "fate", "kept_line_id"
    ) == [
        (1, "age_merged", 3),
        (2, "duplicate", 3),
        (3, "kept", 3),
        (4, "age_merged", 3),
        (5, "kept", 5),
        (6, "incomplete", None),
        (7, "kept", 7),
    ]


def test_rejected_line_preserves_raw_values(repeats):
    assert collect_sorted_rows(
        incomplete_lines(repeats), "patient_name", "doctor", "missing_fields"
    ) == [("Mr. john SMITH", "N/A", "doctor,discharge_date")]
