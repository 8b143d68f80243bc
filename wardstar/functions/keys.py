"""Business keys that identify admissions and dimension members across uploads."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstar.schemas import PATIENT_FIELDS, UNKNOWN_NAME

# The fields of an admission's business key, in the order in which they are hashed.
KEY_FIELDS = (
    "patient_name",
    "date_of_admission",
    "doctor",
    "hospital",
    "medical_condition",
    "billing_amount",
    "room_number",
)

_DIGEST_BYTES = 32


def admission_key_text() -> Column:
    """Concatenate a cleaned row's key fields with `|`, treating nulls as empty strings.

    Dates are formatted as 2024-01-05 and amounts as 1200.0, 1200.5 or 1200.55. Any change to this
    format would make every stored admission look new.
    """
    parts = {name: F.col(name).cast("string") for name in KEY_FIELDS}
    parts["billing_amount"] = F.regexp_replace(parts["billing_amount"], r"0\z", "")
    return F.concat_ws("|", *(F.coalesce(part, F.lit("")) for part in parts.values()))


@cache
def admission_key() -> Column:
    """Return a cleaned row's business key: the SHA-256 hex digest of `admission_key_text`."""
    return F.sha2(admission_key_text(), 256)


def is_digest(key: Column) -> Column:
    """Check whether a business key is a lowercase hex digest, as produced by `admission_key`."""
    return key.rlike(rf"\A[0-9a-f]{{{2 * _DIGEST_BYTES}}}\z")


def pack_key(key: Column) -> Column:
    """Encode a business key as binary without collisions, halving the size of a hex digest.

    Other keys are padded to be longer than a digest. Sort order is only preserved for digests.
    """
    padded = F.concat(F.lit(bytes(_DIGEST_BYTES + 1)), key.cast("binary"))
    return F.when(is_digest(key), F.unhex(key)).otherwise(padded)


def unpack_key(packed: Column) -> Column:
    """Decode a business key encoded by `pack_key`."""
    unpadded = F.substr(packed, F.lit(_DIGEST_BYTES + 2)).cast("string")
    return F.when(F.length(packed) == _DIGEST_BYTES, F.lower(F.hex(packed))).otherwise(
        unpadded
    )


def key_fixes_date() -> Column:
    """Check whether the business key determines the date among cleaned rows passing this check.

    The date is the second field of the key string, unless the patient name contains the delimiter.
    """
    return ~F.coalesce("patient_name", F.lit("")).contains("|")


def patient_source_id() -> Column:
    """Concatenate name, gender and blood type with `_`, skipping nulls."""
    return F.concat_ws("_", *PATIENT_FIELDS)


def has_patient_identity() -> Column:
    """Check that all three patient identity fields are non-null. Empty strings are accepted."""
    has_name, has_gender, has_blood_type = (
        F.isnotnull(field) for field in PATIENT_FIELDS
    )
    return has_name & has_gender & has_blood_type


def match_key(name: Column | str) -> Column:
    """Normalise a name for matching by lowercasing it and trimming trailing spaces."""
    return F.lower(F.rtrim(name))


def hospital_key(hospital: Column) -> Column:
    """Return a cleaned hospital name's report grouping key, mapping null or empty to unknown."""
    return F.lower(F.when(hospital != "", hospital).otherwise(UNKNOWN_NAME))
