"""Small test tables covering the edge cases that the schemas allow.

All values are synthetic, and many are deliberately malformed. The data is skewed: about a third
of the rows share one patient, and about a third share one hospital.
"""

import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import RECEIVED_AT, cells, csv_text, day, raw_records, write_table
from wardstar.schemas import (
    DOCTORS,
    FACTS,
    FIELD_NAMES,
    HOSPITALS,
    INSURERS,
    PATIENTS,
    RAW,
    STAGING,
    UPLOAD_FILES,
)

# The business key of `cells()`.
BASE_KEY = "618627c31378829b509ed269d804ce04a40c49ce0e4154881242ac08c1f1116d"
MAX_BILLING_AMOUNT = Decimal("9999999999.99")

_NAMES = [
    "Ann Lee",
    "ANN LEE",
    "Ann Lea",
    "An Lea",
    "Anne Lee",
    "Zoë O'Kel",
    "Ольвек Мур",
    "𝒳",
    "",
]
_GENDERS = ["Female", "FEMALE", "Male", ""]
_BLOOD_TYPES = ["A+", "a+", "O- ", "O-"]
_DOCTORS = [
    "Jane Davis",
    "JANE DAVIS ",
    "Émile Roux",
    "Emile Roux",
    "Unknown",
    "Nova",
    " ",
    None,
]
_HOSPITALS = [
    "City Hospital",
    "city hospital",
    'The "Old", Ward',
    "North",
    "NORTH ",
    "",
    None,
]
_INSURERS = ["Plan One", "PLAN ONE", "Plan\tTwo", "Plan Three", "unknown", "", None]
_CONDITIONS = ["Asthma", "ASTHMA", "Flu|Cold", "", None]
_BILLING_AMOUNTS = [
    Decimal(0),
    Decimal("-12.30"),
    Decimal("0.01"),
    MAX_BILLING_AMOUNT,
    None,
]

_EDGE_CASE_CELLS = {
    "patient_name": [
        *_NAMES,
        "\tdR.mary-jANE o'neil",
        "Dr.",
        "Mrs. ann",
        "Dr. Mr. ann",
        " NA ",
    ],
    "age": ["45.6", "4e1", "-0.5", "adult", " 7 ", "", "999"],
    "gender": [*_GENDERS, "\N{EM SPACE}", "None"],
    "blood_type": _BLOOD_TYPES,
    "medical_condition": [*_CONDITIONS, "two\nlines", "two\r\nlines", "back\\slash\\"],
    "date_of_admission": [
        "5-1-24",
        "01-01-69",
        "31-12-68",
        "29-02-23",
        "2024-01-05",
        "01-06-23",
    ],
    "doctor": [*_DOCTORS, "DR.\N{NO-BREAK SPACE}jane davis", "dr."],
    "hospital": [*_HOSPITALS, " ", "#1 Clinic"],
    "insurance_provider": [*_INSURERS, "N/A"],
    "billing_amount": [
        "-1200.5",
        "1200",
        "1.2e3",
        "0.005",
        "$,",
        "waived",
        ".5",
        "9999999999.99",
    ],
    "discharge_date": ["03-01-24", "05-01-24", "", "1-3-25"],
    "medication": ['say "ah"', '"', "a,b", " ", "nan"],
    "hospital_latitude": ["39", "40.5000004", "-0.0000005", "north"],
    "hospital_longitude": ["-70", "1e2", ""],
}


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(7)
    lines = [_random_line(rng, i) for i in range(240)]
    tables = {
        RAW: _build_raw_records(lines),
        UPLOAD_FILES: _files(rng, lines),
        STAGING: [_random_staging_record(rng, f"key{i}") for i in range(250, 400)],
        FACTS: [_random_fact_record(rng, i) for i in range(-3, 900, 3)],
        PATIENTS: [_random_patient_record(rng, i) for i in range(1, 30)],
        DOCTORS: _dimension_records(
            DOCTORS, [[name] for name in ("jane davis", *_DOCTORS[1:3], None, None)]
        ),
        HOSPITALS: _dimension_records(
            HOSPITALS,
            [
                ["City Hospital", Decimal("40.5"), Decimal("-74.25")],
                ["CITY HOSPITAL", Decimal("40.9"), Decimal("-74.25")],
                ["Chained", Decimal("41.3"), Decimal("-74.25")],
                ["On the edge", Decimal(48), Decimal(-100)],
                ["Date line west", Decimal(10), Decimal("179.9")],
                ["Date line east", Decimal(10), Decimal("-179.9")],
                ["Off the globe", Decimal(95), Decimal(10)],
                [None, Decimal(30), None],
            ],
        ),
        INSURERS: _dimension_records(INSURERS, [["Plan One"], ["plan one "], [""]]),
    }
    for dimension in (PATIENTS, DOCTORS, HOSPITALS, INSURERS):
        tables[dimension].append(dict(zip(dimension.columns, dimension.unknown_member)))
    for table, records in tables.items():
        write_table(data_dir, table, records)


def _biased_choice(
    rng: random.Random, default, alternatives: list, odds: float = 1 / 3
):
    return default if rng.random() < odds else rng.choice(alternatives)


def _random_line(rng: random.Random, room_number: int) -> dict:
    overrides = {
        name: rng.choice(values)
        for name, values in _EDGE_CASE_CELLS.items()
        if rng.random() < 0.25
    }
    return cells(room_number=str(room_number), **overrides)


def _build_raw_records(lines: list[dict]) -> list[dict]:
    first_batch = (
        lines[:70] + lines[:9] + [line | {"age": "30"} for line in lines[5:15]]
    )
    corrected = [
        line | {"medication": "Other", "gender": "FEMALE"} for line in lines[40:120]
    ]
    oversized = [
        cells(medication="m" * 101),
        cells(patient_name="n" * 250, room_number="r" * 51),
        cells(billing_amount="9999999999.995", age="3e9"),
        cells(hospital_latitude="1e6", doctor=None),
    ]
    return raw_records(
        {
            -2: first_batch,
            3: lines[200:210] + oversized,
            4: [cells(date_of_admission="yesterday")] * 2,
            7: lines[210:220] + [cells(), cells(medication="Other", age=None)],
            9: corrected + [cells(gender="g" * 21, discharge_date=None)],
            10: lines[120:200] + [cells()] * 150,
            11: first_batch,
        }
    )


def _files(rng: random.Random, lines: list[dict]) -> list[dict]:
    def exclude_fields(*fields: str) -> list[str]:
        return [name for name in FIELD_NAMES if name not in fields]

    base_csv = csv_text(lines[:20])
    texts = [
        *[base_csv] * 8,
        "\N{BYTE ORDER MARK}" + csv_text(lines[10:30]).replace("\n", "\r\n") + "\r\n",
        "\n"
        + csv_text(lines[30:50], FIELD_NAMES[::-1]).replace("Blood Type", "Blood_Type"),
        csv_text(lines[50:70], exclude_fields("gender", "hospital_latitude")),
        csv_text(lines[70:75], exclude_fields("room_number")),
        csv_text(lines[75:80], [*FIELD_NAMES, "Ward"]),
        csv_text(lines[80:85], [*FIELD_NAMES, "age"]),
        csv_text([cells()]) + "Short,40",
        csv_text([cells()]) + "," * 17,
        csv_text([cells()]) + '"cut off',
        csv_text([cells(), cells(medication="Other")]),
        csv_text([cells(gender="g" * 21)]),
        csv_text([cells(discharge_date="")]),
        base_csv.replace(",", ";"),
        csv_text([]),
        "",
        None,
    ]
    return [
        {
            "file_id": file_id,
            "file_name": "ward.csv",
            "received_at": RECEIVED_AT + timedelta(days=rng.randrange(4)),
            "csv_text": text,
        }
        for file_id, text in enumerate(texts)
    ]


def _random_stay(rng: random.Random) -> dict:
    admission_day = _biased_choice(
        rng, 20, list(range(-450, 60, 7)) + list(range(40)), odds=0.1
    )
    length_of_stay = rng.choice([0, 1, 1, 2, 5, 9, 30, 400, -2, None])
    return {
        "admission_date": day(admission_day),
        "discharge_date": (
            None if length_of_stay is None else day(admission_day + length_of_stay)
        ),
        "age": rng.choice([45, 45, 46, 17, 80, -1, 2**31 - 1, -(2**31), None]),
        "billing_amount": _biased_choice(
            rng, Decimal(rng.randrange(3_000)), _BILLING_AMOUNTS, odds=0.8
        ),
        "medical_condition": rng.choice(_CONDITIONS),
        "admission_type": rng.choice(["Urgent", "urgent", "Elective ", None]),
        "medication": rng.choice(
            [*_EDGE_CASE_CELLS["medication"], "two\r\nlines", "\\", "", None]
        ),
        "test_results": rng.choice(["Normal", "NORMAL ", None]),
        "room_number": rng.choice(["214", "0214", "", None]),
    }


def _random_staging_record(rng: random.Random, business_key: str) -> dict:
    stay = _random_stay(rng)
    return stay | {
        "source_admission_id": business_key,
        "date_of_admission": _biased_choice(
            rng, stay["admission_date"], [None], odds=0.9
        ),
        "patient_name": _biased_choice(
            rng, "Ann Lee", [*_NAMES, "New Name", "unknown", None]
        ),
        "gender": _biased_choice(rng, "Female", [*_GENDERS, None], odds=0.6),
        "blood_type": _biased_choice(rng, "A+", [*_BLOOD_TYPES, None], odds=0.6),
        "doctor": rng.choice(_DOCTORS),
        "hospital": rng.choice(_HOSPITALS),
        "insurance_provider": rng.choice(_INSURERS),
        "hospital_latitude": rng.choice([Decimal(30), Decimal(31), None]),
        "hospital_longitude": rng.choice([Decimal(-80), Decimal(-90), None]),
    }


def _random_fact_record(rng: random.Random, admission_id: int) -> dict:
    stay = _random_stay(rng)
    return stay | {
        "admission_id": admission_id,
        "source_admission_id": _biased_choice(
            rng, f"key{admission_id}", ["key300", "KEY301", BASE_KEY], 0.8
        ),
        "age_at_admission": stay["age"],
        "patient_id": _biased_choice(rng, 1, [-1, 99, *range(2, 25)]),
        "doctor_id": rng.choice([-1, *range(1, 9)]),
        "hospital_id": _biased_choice(rng, 1, [-1, 2, 3, 5, 7, 8, 99]),
        "insurance_id": rng.choice([-1, 1, 2, 3, 99]),
    }


def _random_patient_record(rng: random.Random, patient_id: int) -> dict:
    name, gender, blood_type = map(rng.choice, (_NAMES, _GENDERS, _BLOOD_TYPES))
    return {
        "patient_id": patient_id,
        "patient_source_id": f"{name}_{gender}_{blood_type}",
        "patient_name": _biased_choice(rng, name, [None], odds=0.9),
        "gender": gender,
        "blood_type": blood_type,
    }


def _dimension_records(dimension, values: list[list]) -> list[dict]:
    return [
        dict(zip(dimension.columns, [n, *row])) for n, row in enumerate(values, start=1)
    ]
