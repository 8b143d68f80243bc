"""Helpers for building test inputs and comparing results. All people and places are fictional."""

import csv
import io
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardstar.schemas import FIELDS_BY_NAME, FIELD_NAMES, RAW, Table
from wardstar.sources.tables import literal_table
from wardstar.warehouse.tables import Warehouse

RECEIVED_AT = datetime(2024, 2, 1, 8, 30)

BASE_CELLS = {
    "patient_name": "Mr. john SMITH",
    "age": "45",
    "gender": "Male",
    "blood_type": "A+",
    "medical_condition": "Asthma",
    "date_of_admission": "05-01-24",
    "doctor": "Dr. Jane Davis",
    "hospital": "City Hospital",
    "insurance_provider": "Plan One",
    "billing_amount": "$1,200.50",
    "room_number": "101",
    "admission_type": "Urgent",
    "discharge_date": "09-01-24",
    "medication": "Aspirin",
    "test_results": "Normal",
    "hospital_latitude": "40.5",
    "hospital_longitude": "-74.25",
}


def day(offset: int | None) -> date | None:
    """Return the date `offset` days after 2024-01-01, or None if `offset` is None."""
    return None if offset is None else date(2024, 1, 1) + timedelta(offset)


def cells(**changes) -> dict:
    """Return the 17 raw field values of a valid line, overridden by `changes`."""
    return BASE_CELLS | changes


def staged(key: str, **changes) -> dict:
    typed_fields = {
        "source_admission_id": key,
        "patient_name": "John Smith",
        "age": 45,
        "date_of_admission": day(4),
        "doctor": "Jane Davis",
        "billing_amount": Decimal("1200.50"),
        "discharge_date": day(8),
        "hospital_latitude": Decimal("40.5"),
        "hospital_longitude": Decimal("-74.25"),
    }
    return BASE_CELLS | typed_fields | changes


def fact_record(
    admission_id: int, admitted: int = 0, discharged: int | None = 3, **changes
) -> dict:
    return {
        "admission_id": admission_id,
        "source_admission_id": f"key{admission_id}",
        "patient_id": 1,
        "doctor_id": 1,
        "hospital_id": 1,
        "insurance_id": 1,
        "admission_date": day(admitted),
        "discharge_date": day(discharged),
        "age_at_admission": 45,
        "billing_amount": Decimal(100),
        "medical_condition": "Asthma",
        "room_number": "101",
    } | changes


def raw_records(batches: dict[int, list[dict]]) -> list[dict]:
    lines = [(batch_id, line) for batch_id, batch in batches.items() for line in batch]
    return [
        {"line_id": line_id, "batch_id": batch_id, "received_at": RECEIVED_AT, **line}
        for line_id, (batch_id, line) in enumerate(lines, start=1)
    ]


def feed(spark: SparkSession, *batches: list[dict]) -> DataFrame:
    """Create a raw feed DataFrame with batch IDs numbered from 1."""
    return create_table_df(spark, RAW, raw_records(dict(enumerate(batches, start=1))))


def create_table_df(
    spark: SparkSession, table: Table, records: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, records), table.schema)


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return literal_table(spark, rows, StructType.fromDDL(schema_ddl))


def write_table(data_dir: Path, table: Table, records: Iterable[dict]) -> None:
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, records), data_dir / f"{table.name}.parquet")


def csv_text(lines: Iterable[dict], fields: Sequence[str] = FIELD_NAMES) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    writer.writerow(
        FIELDS_BY_NAME[name].header if name in FIELDS_BY_NAME else name
        for name in fields
    )
    writer.writerows([line.get(name) for name in fields] for line in lines)
    return buffer.getvalue()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def collect_star_rows(warehouse: Warehouse) -> dict[str, list[tuple]]:
    """Collect the rows visible to readers of each star schema table, keyed by table name."""
    return {
        table.name: collect_sorted_rows(df) for table, df in warehouse.star().items()
    }


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter that is populated with the block's Spark metrics on exit.

    The keys are `jobs`, `tasks`, input `rows`, and bytes `shuffled` and `written` to files.
    """
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = Counter()
    status_store = sc._jsc.sc().statusStore()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = list(sc._jsc.sc().statusTracker().getJobIdsForTag(job_tag))
    stages = {
        stage for job in jobs for stage in sc.statusTracker().getJobInfo(job).stageIds
    }
    metrics.update(jobs=len(jobs))
    for stage in map(status_store.lastStageAttempt, stages):
        metrics.update(
            rows=stage.inputRecords(),
            tasks=stage.numCompleteTasks(),
            shuffled=stage.shuffleWriteBytes(),
            written=stage.outputBytes(),
        )


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    conn = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(str(file)).create_view(file.stem)
    return conn


def assert_matches_sql(
    result: pa.Table, sql: str, data_dir: Path | str, sums: bool = False
) -> None:
    """Assert that `result` and `sql` match in schema and rows, rounding doubles to nine decimals.

    Large sums of doubles lack that precision; set `sums` to allow a relative tolerance of 1e-12.
    """
    conn = connect_duckdb(data_dir)
    conn.register("result", result)
    conn.execute(f"CREATE TABLE expected AS {sql}")
    actual = conn.table("result")
    expected = conn.table("expected")
    assert (actual.columns, actual.types) == (expected.columns, expected.types)

    columns = ", ".join(
        f"round({field.name}, 9)" if pa.types.is_floating(field.type) else field.name
        for field in result.schema
    )
    diff_sql = (
        f"SELECT {columns} FROM {{}} EXCEPT ALL SELECT {columns} FROM {{}} ORDER BY ALL"
    )
    unexpected = conn.execute(diff_sql.format("result", "expected")).fetchall()
    missing = conn.execute(diff_sql.format("expected", "result")).fetchall()
    if sums:
        assert [list(map(float, row)) for row in unexpected] == [
            pytest.approx(list(map(float, row)), rel=1e-12) for row in missing
        ]
    else:
        assert unexpected == missing == []


def _to_arrow_table(table: Table, records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(table.schema))
