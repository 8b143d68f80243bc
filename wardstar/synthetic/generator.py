"""Generate synthetic hospitals and admissions.

Each value is sampled by hashing the seed, row key and field. The output for a given seed is
therefore deterministic, regardless of partitioning or task retries.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wardstar.functions.dates import format_short_date
from wardstar.functions.tuning import array_literal
from wardstar.schemas import (
    AMOUNT,
    COORDINATE_FIELDS,
    DEGREES,
    FIELD_NAMES,
    TEXT,
    struct_of,
)
from wardstar.sources.csv_files import LINES_PER_BATCH
from wardstar.sources.tables import literal_table

MAX_HOSPITALS = 10_000
_LINES_PER_TASK = 1_000_000

# Inclusive bounds for uniform sampling.
LATITUDE_RANGE = (25, 48)
LONGITUDE_RANGE = (-124, -70)
AGE_RANGE = (18, 90)
ADMISSION_DATE_RANGE = (date(2019, 1, 1), date(2025, 10, 31))
STAY_DAYS_RANGE = (1, 15)
BILLING_RANGE = (1_000, 50_000)
ROOM_RANGE = (100, 599)

# Values of the categorical fields in an upload.
CODES = {
    "gender": ("Male", "Female"),
    "blood_type": ("A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"),
    "admission_type": ("Emergency", "Urgent", "Elective"),
    "test_results": ("Normal", "Abnormal", "Inconclusive"),
}

# Fictional names, so that generated lines cannot be mistaken for real records.
PLACES = (
    "Ashmere",
    "Brillow",
    "Cardwen",
    "Dovrin",
    "Elmswick",
    "Farrowby",
    "Glenvar",
    "Hartmoor",
)
HOSPITAL_SUFFIXES = ("Infirmary", "Health Campus", "Care House", "Regional Wards")
FIRST_NAMES = "Avrel Brisa Corvin Delmi Elsko Fenra Garvo Hilvi Isbet Jorun Kelva Lumo Marit Nevko".split()
LAST_NAMES = "Ambrik Belvane Cordel Drumma Estrel Falkor Grenna Holvig Ivrane Jessop Korlin Lundry".split()
SYNTHETIC_VALUES = {
    "medical_condition": (
        "Amber Fever",
        "Brennitis",
        "Corvalgia",
        "Dunmore Cough",
        "Elkin Syndrome",
        "Fennosis",
        "Garrow Fracture",
    ),
    "insurance_provider": (
        "Alderfen Mutual",
        "Brookvane Cover",
        "Calloway Assurance",
        "Dunlin Health Plan",
        "Eastmere Care",
    ),
    "medication": (
        "Avrodex",
        "Belquine",
        "Corvaxil",
        "Delprane",
        "Elzomor",
        "Fentacin",
    ),
}


def generate_places(spark: SparkSession) -> DataFrame:
    """Return default place names for `generate_hospital_catalogue`."""
    return literal_table(spark, [(place,) for place in PLACES], struct_of(place=TEXT))


def generate_hospital_catalogue(places: DataFrame, seed: int = 0) -> DataFrame:
    """Generate four hospitals with fixed coordinates per name in the single-column `places`."""
    hospitals = places.toDF("place").select(
        "place", F.explode(F.lit(list(HOSPITAL_SUFFIXES))).alias("suffix")
    )
    name = F.concat_ws(" ", "place", "suffix")
    sampler = _RowSampler(seed, name)
    return hospitals.select(
        name.alias("hospital_name"),
        sampler.decimal("latitude", LATITUDE_RANGE, DEGREES).alias("hospital_latitude"),
        sampler.decimal("longitude", LONGITUDE_RANGE, DEGREES).alias(
            "hospital_longitude"
        ),
    )


def generate_admission_lines(
    hospitals: DataFrame,
    num_lines: int,
    seed: int = 0,
    lines_per_batch: int = LINES_PER_BATCH,
) -> DataFrame:
    """Generate `num_lines` complete upload lines with string fields, each batch in one partition.

    Lines are generated by the tasks that write them, avoiding a shuffle. The hospital catalogue
    (at most `MAX_HOSPITALS` rows) is embedded in the query plan as a literal.
    """
    spark = hospitals.sparkSession
    catalogue = sorted(
        tuple(map(str, row)) for row in hospitals.take(MAX_HOSPITALS + 1)
    )
    if not 1 <= len(catalogue) <= MAX_HOSPITALS:
        raise ValueError(f"the catalogue must have 1 to {MAX_HOSPITALS} hospitals")
    num_batches = -(-num_lines // lines_per_batch)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_lines // _LINES_PER_TASK
    )
    last_line = F.least(F.col("id") * lines_per_batch, F.lit(num_lines))
    lines = spark.range(1, num_batches + 1, numPartitions=num_partitions).select(
        F.col("id").alias("batch_no"),
        F.explode(F.sequence((F.col("id") - 1) * lines_per_batch + 1, last_line)).alias(
            "line_no"
        ),
    )

    sampler = _RowSampler(seed, F.col("line_no"))
    start_date, end_date = ADMISSION_DATE_RANGE
    admission_date = F.date_add(
        F.lit(start_date), sampler.whole("day", (0, (end_date - start_date).days))
    )
    hospital = F.element_at(
        array_literal(catalogue, "array<array<string>>"),
        sampler.whole("hospital", (1, len(catalogue))),
    )
    fields = {
        "patient_name": sampler.name("patient"),
        "age": sampler.whole("age", AGE_RANGE),
        "date_of_admission": format_short_date(admission_date),
        "discharge_date": format_short_date(
            F.date_add(admission_date, sampler.whole("stay", STAY_DAYS_RANGE))
        ),
        "doctor": F.concat(F.lit("Dr. "), sampler.name("doctor")),
        **{
            name: F.get(hospital, i)
            for i, name in enumerate(("hospital", *COORDINATE_FIELDS))
        },
        "billing_amount": sampler.decimal("bill", BILLING_RANGE, AMOUNT),
        "room_number": sampler.whole("room", ROOM_RANGE),
        **{
            field: sampler.choice(field, values)
            for field, values in (CODES | SYNTHETIC_VALUES).items()
        },
    }
    return lines.select(
        "batch_no", *(fields[n].cast(TEXT).alias(n) for n in FIELD_NAMES)
    )


class _RowSampler:
    """Deterministic per-row uniform sampler. Different labels give independent samples."""

    def __init__(self, seed: int, row_key: Column):
        self._seed = F.lit(seed)
        self._row = row_key

    def whole(self, label: str, bounds: tuple[int, int]) -> Column:
        low, high = bounds
        hash_value = F.xxhash64(self._seed, F.lit(label), self._row)
        return (F.pmod(hash_value, F.lit(high - low + 1)) + low).cast("int")

    def decimal(
        self, label: str, bounds: tuple[int, int], data_type: DecimalType
    ) -> Column:
        scale_factor = 10**data_type.scale
        unscaled_value = self.whole(
            label, (bounds[0] * scale_factor, bounds[1] * scale_factor)
        )
        return (unscaled_value * F.lit(Decimal(1) / scale_factor)).cast(data_type)

    def choice(self, label: str, values: Sequence[str]) -> Column:
        return F.element_at(
            array_literal(values, "array<string>"), self.whole(label, (1, len(values)))
        )

    def name(self, label: str) -> Column:
        first_name = self.choice(f"{label} first name", FIRST_NAMES)
        return F.concat_ws(
            " ", first_name, self.choice(f"{label} last name", LAST_NAMES)
        )
