"""Rank staged visits for the patient dimension, the only one whose members are updated.

A patient is identified by name, gender and blood type, compared case-insensitively. The stored
spelling comes from the patient's latest row in the latest batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.keys import has_patient_identity, match_key, patient_source_id
from wardstar.operators.numbering import number_within_groups


def latest_visit_ordering() -> Column:
    """Return a sort key: admission date descending with nulls last, then business key."""
    admission_date = F.col("date_of_admission")
    return F.struct(
        admission_date.isNull().alias("undated"),
        (-F.unix_date(admission_date)).alias("days_before_1970"),
        "source_admission_id",
    )


def rank_visits(staged_df: DataFrame) -> DataFrame:
    """Rank each patient's staged rows, latest first. Rank 1 supplies the patient's attributes."""
    visits_df = staged_df.filter(has_patient_identity()).select(
        "source_admission_id",
        match_key(patient_source_id()).alias("patient_key"),
        "date_of_admission",
    )
    return number_within_groups(
        visits_df, "patient_key", [latest_visit_ordering()], "visit_rank"
    )
