"""Upload field definitions and warehouse table schemas."""

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
ID = LongType()
INTEGER = IntegerType()
FLAG = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)
DEGREES = DecimalType(12, 6)

UNKNOWN_ID = -1
UNKNOWN_NAME = "Unknown"


class FieldKind(Enum):
    """The semantic type of a field, which determines how its values are cleaned."""

    LABEL = auto()
    PERSON = auto()
    AGE = auto()
    MONEY = auto()
    COORDINATE = auto()
    DAY = auto()


_CLEAN_TYPES = {
    FieldKind.LABEL: TEXT,
    FieldKind.PERSON: TEXT,
    FieldKind.AGE: INTEGER,
    FieldKind.MONEY: AMOUNT,
    FieldKind.COORDINATE: DEGREES,
    FieldKind.DAY: DATE,
}


@dataclass(frozen=True)
class Field:
    """An upload column. `width` is the maximum length of its narrowest target warehouse column."""

    name: str
    header: str
    kind: FieldKind
    required: bool
    width: int | None = None

    @property
    def clean_type(self) -> DataType:
        return _CLEAN_TYPES[self.kind]

    @property
    def is_text(self) -> bool:
        return self.kind in (FieldKind.LABEL, FieldKind.PERSON)

    @property
    def is_number(self) -> bool:
        return self.kind in (FieldKind.AGE, FieldKind.MONEY, FieldKind.COORDINATE)


# Upload columns in CSV order, with their headers and maximum text lengths.
FIELDS = (
    Field("patient_name", "Name", FieldKind.PERSON, required=True, width=255),
    Field("age", "Age", FieldKind.AGE, required=True),
    Field("gender", "Gender", FieldKind.LABEL, required=False, width=20),
    Field("blood_type", "Blood Type", FieldKind.LABEL, required=False, width=10),
    Field(
        "medical_condition",
        "Medical Condition",
        FieldKind.LABEL,
        required=True,
        width=100,
    ),
    Field("date_of_admission", "Date of Admission", FieldKind.DAY, required=True),
    Field("doctor", "Doctor", FieldKind.PERSON, required=True, width=255),
    Field("hospital", "Hospital", FieldKind.LABEL, required=True, width=255),
    Field(
        "insurance_provider",
        "Insurance Provider",
        FieldKind.LABEL,
        required=False,
        width=255,
    ),
    Field("billing_amount", "Billing Amount", FieldKind.MONEY, required=True),
    Field("room_number", "Room Number", FieldKind.LABEL, required=True, width=50),
    Field(
        "admission_type", "Admission Type", FieldKind.LABEL, required=False, width=100
    ),
    Field("discharge_date", "Discharge Date", FieldKind.DAY, required=True),
    Field("medication", "Medication", FieldKind.LABEL, required=False, width=100),
    Field("test_results", "Test Results", FieldKind.LABEL, required=False, width=100),
    Field(
        "hospital_latitude", "Hospital Latitude", FieldKind.COORDINATE, required=False
    ),
    Field(
        "hospital_longitude", "Hospital Longitude", FieldKind.COORDINATE, required=False
    ),
)
FIELDS_BY_NAME = {field.name: field for field in FIELDS}
FIELD_NAMES = tuple(FIELDS_BY_NAME)
PATIENT_FIELDS = ("patient_name", "gender", "blood_type")
COORDINATE_FIELDS = ("hospital_latitude", "hospital_longitude")
PATIENT_SOURCE_ID_WIDTH = 255


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table name and schema. The first column is the row identifier."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def id(self) -> str:
        return self.columns[0]


@dataclass(frozen=True, eq=False)
class Dimension(Table):
    """A dimension table. Fact rows with no matching member reference `unknown_member`."""

    staged_fields: tuple[str, ...]
    unknown_member: tuple

    @property
    def natural_key(self) -> str:
        return self.columns[1]


RAW = Table(
    "raw_admissions",
    struct_of(
        line_id=ID,
        batch_id=ID,
        received_at=TIMESTAMP,
        **dict.fromkeys(FIELD_NAMES, TEXT)
    ),
)
UPLOAD_FILES = Table(
    "upload_files",
    struct_of(file_id=ID, file_name=TEXT, received_at=TIMESTAMP, csv_text=TEXT),
)
STAGING = Table(
    "staging_admissions",
    struct_of(
        source_admission_id=TEXT, **{field.name: field.clean_type for field in FIELDS}
    ),
)
FACTS = Table(
    "fact_admissions",
    struct_of(
        admission_id=ID,
        source_admission_id=TEXT,
        patient_id=ID,
        doctor_id=ID,
        hospital_id=ID,
        insurance_id=ID,
        admission_date=DATE,
        discharge_date=DATE,
        age_at_admission=INTEGER,
        admission_type=TEXT,
        medication=TEXT,
        test_results=TEXT,
        room_number=TEXT,
        billing_amount=AMOUNT,
        medical_condition=TEXT,
    ),
)
PATIENTS = Dimension(
    "dim_patients",
    struct_of(
        patient_id=ID,
        patient_source_id=TEXT,
        patient_name=TEXT,
        gender=TEXT,
        blood_type=TEXT,
    ),
    staged_fields=PATIENT_FIELDS,
    unknown_member=(UNKNOWN_ID, "UNKNOWN", UNKNOWN_NAME, UNKNOWN_NAME, UNKNOWN_NAME),
)
DOCTORS = Dimension(
    "dim_doctors",
    struct_of(doctor_id=ID, doctor_name=TEXT),
    staged_fields=("doctor",),
    unknown_member=(UNKNOWN_ID, UNKNOWN_NAME),
)
HOSPITALS = Dimension(
    "dim_hospitals",
    struct_of(
        hospital_id=ID,
        hospital_name=TEXT,
        hospital_latitude=DEGREES,
        hospital_longitude=DEGREES,
    ),
    staged_fields=("hospital",),
    unknown_member=(UNKNOWN_ID, UNKNOWN_NAME, 0, 0),
)
INSURERS = Dimension(
    "dim_insurance",
    struct_of(insurance_id=ID, insurance_provider=TEXT),
    staged_fields=("insurance_provider",),
    unknown_member=(UNKNOWN_ID, UNKNOWN_NAME),
)

NAMED_DIMENSIONS = (DOCTORS, HOSPITALS, INSURERS)
DIMENSIONS = (PATIENTS, *NAMED_DIMENSIONS)
STAR_TABLES = (FACTS, *DIMENSIONS)
WAREHOUSE_TABLES = (STAGING, *STAR_TABLES)

# Staged rows from all loaded batches, so the star schema can be rebuilt without a given batch.
LOADED_ROWS = Table(
    "loaded_rows",
    StructType([*STAGING.schema, *struct_of(batch_id=ID, key_fixes_date=FLAG)]),
)

# Patient updates are merged on read, so a load writes only changed rows instead of the whole
# dimension. Compaction merges them into the dimension and retains them in the history table.
PATIENT_VALUES = struct_of(**dict.fromkeys(PATIENT_FIELDS, TEXT))
PATIENT_UPDATES = Table(
    "patient_updates",
    StructType(
        [
            *PATIENTS.schema,
            *struct_of(revision=ID, batch_id=ID, previous=PATIENT_VALUES),
        ]
    ),
)
PATIENT_HISTORY = Table("patient_history", PATIENT_UPDATES.schema)

# The load outcome for each version of each upload submitted as a file or folder.
UPLOAD_IDENTITY = struct_of(
    batch_id=ID, upload_name=TEXT, upload_path=TEXT, version=TEXT, received_at=TIMESTAMP
)
UPLOAD_OUTCOMES = Table(
    "upload_outcomes",
    StructType(
        [
            *UPLOAD_IDENTITY,
            *struct_of(status=TEXT, lines_read=ID, incomplete_lines=ID, staged=ID),
            *struct_of(inserted=ID, skipped=ID, inserted_billing=TOTAL),
            *struct_of(
                new_patients=ID, new_doctors=ID, new_hospitals=ID, new_insurers=ID
            ),
        ]
    ),
)

LOAD_AUDIT_TABLES = (LOADED_ROWS, PATIENT_UPDATES, PATIENT_HISTORY, UPLOAD_OUTCOMES)
