"""End-to-end load tests, from uploaded files to outcomes. The malformed uploads are synthetic."""

import gzip
import os
import random

import pytest

from tests.support import (
    RECEIVED_AT,
    cells,
    csv_text,
    feed,
    collect_sorted_rows,
    create_table_df,
    collect_sorted_values,
    write_table,
)
from wardstar.feed.archive import archive_uploads
from wardstar.folders import read_table
from wardstar.plans import lenient
from wardstar.schemas import (
    DOCTORS,
    FACTS,
    FIELD_NAMES,
    RAW,
    UPLOAD_FILES,
)
from wardstar.synthetic.generator import (
    generate_admission_lines,
    generate_hospital_catalogue,
    generate_places,
)
from wardstar.warehouse.tables import Warehouse

DOCTOR = cells()["doctor"]
REJECTED_ROW = cells(doctor="Never Loaded")
FIELDS_WITHOUT_GENDER = [name for name in reversed(FIELD_NAMES) if name != "gender"]

# File name -> (CSV text, (expected status, staged row count, inserted row count)).
UPLOADS = {
    "first.csv": (
        csv_text([cells(), cells(age="41"), cells(doctor="")]),
        ("loaded", 1, 1),
    ),
    "again [1] 50%+é.csv": (
        csv_text([cells(), cells(room_number="2")]),
        ("loaded", 2, 1),
    ),
    "reordered.csv": (
        csv_text([cells(room_number="3")], FIELDS_WITHOUT_GENDER),
        ("loaded", 1, 1),
    ),
    "windows.csv": (
        "\N{BYTE ORDER MARK}"
        + csv_text([cells(room_number="4")]).replace("\n", "\r\n")
        + "\r\n",
        ("loaded", 1, 1),
    ),
    "short.csv": (
        csv_text([cells(room_number="5")]) + "Ann Lee,40\n",
        ("loaded", 1, 1),
    ),
    "wide.csv": (
        csv_text([REJECTED_ROW, cells(medication="m" * 101)]),
        ("too_wide", 0, 0),
    ),
    "conflict.csv": (
        csv_text([REJECTED_ROW, REJECTED_ROW | {"medication": "X"}]),
        ("key_conflict", 0, 0),
    ),
    "undated.csv": (
        csv_text([REJECTED_ROW | {"discharge_date": "soon"}]),
        ("empty", 0, 0),
    ),
    "header.csv": (csv_text([]), ("empty", 0, 0)),
    "missing.csv": (
        csv_text([REJECTED_ROW], FIELD_NAMES[1:]),
        ("missing_column", 0, 0),
    ),
    "unknown.csv": (
        csv_text([REJECTED_ROW], [*FIELD_NAMES, "Ward"]),
        ("unknown_column", 0, 0),
    ),
    "twice.csv": (
        csv_text([REJECTED_ROW], [*FIELD_NAMES, "age"]),
        ("unknown_column", 0, 0),
    ),
    "long.csv": (csv_text([REJECTED_ROW]) + "," * 17, ("unreadable", 0, 0)),
    "cut.csv": (csv_text([REJECTED_ROW]) + 'Ann Lee,40,"Fem', ("unreadable", 0, 0)),
    "open quote.csv": (
        csv_text(
            [REJECTED_ROW, REJECTED_ROW | {"hospital_longitude": "Q"}, REJECTED_ROW]
        ).replace("Q", '"-74'),
        ("unreadable", 0, 0),
    ),
    "no bytes.csv": ("", ("unreadable", 0, 0)),
    "nothing.csv": ("\n", ("unreadable", 0, 0)),
}
EXPECTED_OUTCOMES = sorted((name, *outcome) for name, (_, outcome) in UPLOADS.items())


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    for mtime, (name, (text, _)) in enumerate(UPLOADS.items(), start=1_700_000_000):
        (inbox_dir / name).write_bytes(text.encode())
        os.utime(inbox_dir / name, (mtime, mtime))
    return inbox_dir


def create_backlog_df(spark, file_contents: dict[str, str]):
    records = (
        {
            "file_id": file_id,
            "file_name": name,
            "received_at": RECEIVED_AT,
            "csv_text": text,
        }
        for file_id, (name, text) in enumerate(file_contents.items())
    )
    return create_table_df(spark, UPLOAD_FILES, records)


def test_archive_preserves_all_lines_of_readable_uploads_in_order(
    spark, inbox, tmp_path
):
    archive_dir = str(tmp_path / "archive")
    statuses = dict(
        collect_sorted_rows(
            archive_uploads(spark, f"{inbox}/*", archive_dir), "upload_name", "status"
        )
    )
    assert [
        statuses[name] for name in ("wide.csv", "header.csv", "missing.csv", "cut.csv")
    ] == [
        "archived",
        "empty",
        "missing_column",
        "unreadable",
    ]
    lines = collect_sorted_rows(
        read_table(spark, archive_dir, RAW), "line_id", "batch_id", "age", "doctor"
    )
    assert [line[0] for line in lines] == list(range(1, 15))
    assert lines[:3] == [(1, 1, "45", DOCTOR), (2, 1, "41", DOCTOR), (3, 1, "45", None)]

    (tmp_path / "batch_id=1").write_text(csv_text([cells()]))
    duplicate_outcome_df = archive_uploads(
        spark, str(tmp_path / "batch_id=1"), archive_dir
    )
    assert collect_sorted_values(duplicate_outcome_df, "status") == ["repeated_batch"]
    assert read_table(spark, archive_dir, RAW).count() == 14

    (tmp_path / "batch_id=0").write_text(csv_text([cells()]))
    late_outcome_df = archive_uploads(spark, str(tmp_path / "batch_id=0"), archive_dir)
    assert collect_sorted_rows(late_outcome_df, "batch_id", "status") == [
        (0, "archived")
    ]


def test_lenient_load_quarantines_invalid_rows_intact_and_loads_valid_rows(
    spark, warehouse_path
):
    oversized_value = " " + "m" * 6_000
    lines = [
        cells(medication=oversized_value),
        cells(room_number="2"),
        cells(room_number="2", medication="Other"),
        cells(room_number="3", doctor="N/A", discharge_date=""),
        cells(doctor="Ode Ruel", date_of_admission="31-02-24"),
    ]
    outcomes_df = lenient.load_leniently(feed(spark, lines), warehouse_path)
    count_cols = (
        "lines_read",
        "wide_lines",
        "conflict_rows",
        "staged",
        "undated",
        "inserted",
    )
    assert collect_sorted_rows(outcomes_df, *count_cols) == [(5, 1, 2, 2, 1, 1)]

    warehouse = Warehouse(spark, warehouse_path)
    assert collect_sorted_rows(
        warehouse.read(lenient.QUARANTINED_LINES), "reason", "fields", "medication"
    ) == [("too_wide", "medication", oversized_value)]
    assert collect_sorted_rows(
        warehouse.read(lenient.QUARANTINED_ROWS), "batch_id", "medication"
    ) == [
        (1, "Aspirin"),
        (1, "Other"),
    ]
    assert collect_sorted_rows(
        warehouse.read(FACTS), "doctor_id", "length_of_stay"
    ) == [(-1, 0)]
    assert collect_sorted_values(warehouse.read(DOCTORS), "doctor_name") == [
        "Ode Ruel",
        "Unknown",
    ]
