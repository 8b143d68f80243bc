"""Per-stay predictions. Each model is trained on older facts and scores recent ones.

Length of stay and billing amount are log-transformed for training. Their drivers are
multiplicative, and the transform limits the effect of outliers and keeps predictions near the
typical value rather than the mean.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.keys import match_key
from wardstar.functions.measures import (
    is_discharged,
    has_known_members,
    zero_if_null,
    stay_days,
)
from wardstar.models.linear import FeatureSpec, with_estimate, with_probability
from wardstar.reports.journeys import READMISSION_DAYS, with_readmitted
from wardstar.sources.scratch import materialize

RECENT_DAYS = 180
_DAYS_PER_YEAR = 365
_TYPICAL_AGE = 50
_MAX_PLAUSIBLE_AGE = 115


def get_latest_admission_date(facts: DataFrame) -> Column:
    """Return the latest admission date as a literal, which allows predicate pushdown."""
    return F.lit(facts.agg(F.max("admission_date").cast("string")).first()[0]).cast(
        "date"
    )


def plausible_age() -> Column:
    age = F.col("age_at_admission")
    return F.when(age.between(0, _MAX_PLAUSIBLE_AGE), age)


def predict_stay_lengths(facts: DataFrame) -> DataFrame:
    """Predict length of stay for the last 180 days of admissions from admission-time features."""
    is_recent = F.col("admission_date") >= F.date_sub(
        get_latest_admission_date(facts), RECENT_DAYS
    )
    train_df = facts.filter(~is_recent & is_discharged())
    features = _build_admission_features()
    return with_estimate(
        facts.filter(is_recent), train_df, F.log1p(stay_days()), features
    ).select(
        "admission_id",
        F.when(is_discharged(), stay_days()).alias("actual_days"),
        F.round(F.expm1("estimate"), 3).alias("predicted_days"),
    )


def predict_bills(facts: DataFrame) -> DataFrame:
    """Predict the billing amount for unbilled stays and for stays from the last 180 days."""
    as_of_date = get_latest_admission_date(facts)
    to_score = (
        F.col("admission_date") >= F.date_sub(as_of_date, RECENT_DAYS)
    ) | F.isnull("billing_amount")
    features = _build_admission_features(
        stay=F.log1p(stay_days()),
        stay_unknown=~is_discharged().eqNullSafe(True),
        years_ago=F.datediff(as_of_date, "admission_date") / _DAYS_PER_YEAR,
    )
    label = F.log1p(F.abs("billing_amount"))
    return with_estimate(
        facts.filter(to_score), facts.filter(~to_score), label, features
    ).select(
        "admission_id",
        "billing_amount",
        F.round(F.expm1("estimate"), 2).alias("expected_billing"),
    )


def predict_readmissions(facts: DataFrame) -> DataFrame:
    """Predict 30-day readmission risk for the last year's discharges with a known outcome.

    The training period ends 30 days before that year to prevent label leakage.
    """
    days_ago = F.datediff(get_latest_admission_date(facts), "discharge_date")
    facts = facts.filter(has_known_members("patient_id"))
    discharges = facts.filter(is_discharged()).withColumn(
        "day", F.col("discharge_date")
    )
    outcomes = with_readmitted(discharges.select("patient_id", "day").distinct(), facts)
    examples = materialize(
        discharges.join(outcomes, ["patient_id", "day"])
        .join(_summarize_prior_admissions(facts), ["patient_id", "admission_date"])
        .drop("source_admission_id", "medication", "room_number"),
        "discharges",
    )
    features = _build_admission_features(
        stay=F.log1p(stay_days()),
        ever_before=F.log1p("admissions_before"),
        last_year=F.log1p("admissions_in_year_before"),
        recency=zero_if_null(1 / F.sqrt("days_since_previous")),
    )
    recent_df = examples.filter(days_ago.between(READMISSION_DAYS, _DAYS_PER_YEAR))
    train_df = examples.filter(days_ago > _DAYS_PER_YEAR + READMISSION_DAYS)
    return with_probability(recent_df, train_df, F.col("readmitted"), features).select(
        "admission_id", "readmitted", F.round("probability", 4).alias("risk")
    )


def _build_admission_features(**extra_numeric_features: Column) -> FeatureSpec:
    age = F.coalesce(plausible_age(), F.lit(_TYPICAL_AGE)) / _TYPICAL_AGE
    return FeatureSpec(
        numbers={"age": age, **extra_numeric_features},
        categories={
            "condition": match_key("medical_condition"),
            "admission_type": match_key("admission_type"),
            "hospital": F.col("hospital_id"),
            "insurer": F.col("insurance_id"),
        },
    )


def _summarize_prior_admissions(facts: DataFrame) -> DataFrame:
    """Compute the count and recency of prior admissions per patient and admission date."""
    patient_window = Window.partitionBy("patient_id").orderBy(
        F.unix_date("admission_date")
    )

    def count_prior_admissions(start_offset: int) -> Column:
        return zero_if_null(
            F.sum("count").over(patient_window.rangeBetween(start_offset, -1))
        )

    return (
        facts.groupBy("patient_id", "admission_date")
        .count()
        .select(
            "patient_id",
            "admission_date",
            count_prior_admissions(Window.unboundedPreceding).alias(
                "admissions_before"
            ),
            count_prior_admissions(-_DAYS_PER_YEAR).alias("admissions_in_year_before"),
            F.datediff(
                "admission_date", F.lag("admission_date").over(patient_window)
            ).alias("days_since_previous"),
        )
    )
