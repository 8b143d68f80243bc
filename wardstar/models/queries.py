"""Queries that train and apply the models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardstar.folders import read_star, read_table
from wardstar.models import forecast, matching, segments, stays
from wardstar.schemas import FACTS


def predict_length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the length of recent stays from data available at admission, for bed planning.

    Returns one row per fact from the last 180 days, with the actual length of stay. The model is
    trained only on older facts.
    """
    return stays.predict_stay_lengths(read_table(spark, data_dir, FACTS))


def predict_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate billing amounts, to value unbilled admissions and to check recent ones.

    Returns one row per fact that is unbilled or from the last 180 days. These facts are excluded
    from training.
    """
    return stays.predict_bills(read_table(spark, data_dir, FACTS))


def predict_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 30-day readmission risk for each recent discharge.

    Returns one row per discharge from 30 to 365 days ago, with the actual outcome.
    """
    return stays.predict_readmissions(read_table(spark, data_dir, FACTS))


def forecast_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each hospital's last four weeks of admissions, alongside the actual counts.

    Returns one row per hospital and day. The model is trained only on facts before these weeks.
    """
    return forecast.forecast_admissions(read_table(spark, data_dir, FACTS))


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients by age, admission count, length of stay and billing.

    Returns one row per admitted patient, with a text description of their segment.
    """
    return segments.cluster_patients(read_star(spark, data_dir))


def probabilistic_patient_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate patient records, and records that combine several people with the same name.

    Returns one row per record and run of birth years. Rows sharing a `person_id` are one person.
    """
    return matching.match_patients(read_star(spark, data_dir))
