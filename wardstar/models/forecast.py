"""Daily admissions forecasting.

A single hospital's daily counts are too noisy to model, so a Poisson regression on weekday,
seasonality and trend is fitted to the whole network. The forecast is scaled to the level of recent
months, then allocated to hospitals in proportion to their recent volumes.
"""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.measures import zero_if_null
from wardstar.models.linear import linear_score
from wardstar.models.stays import get_latest_admission_date
from wardstar.sources.scratch import materialize

_DAYS_PER_YEAR = 365.25
# Half-lives of the exponential decay weights applied to past days.
_LEVEL_HALF_LIFE_YEARS = 0.1
_SHARE_HALF_LIFE_YEARS = 0.5
_PATTERN_HALF_LIFE_YEARS = 2.0
# Days in this oldest fraction of the facts get a separate level because they include outlier dates.
_STRAY_SHARE = 0.005


def forecast_admissions(
    facts: DataFrame,
    horizon_days: int = 28,
    min_seasonal_years: float = 1.5,
    max_growth: float = 2.0,
) -> DataFrame:
    """Forecast the last `horizon_days` from all earlier days and return forecasts with actuals.

    Seasonality and trend cannot be separated in a short history, so they are only fitted given at
    least `min_seasonal_years` of data. Forecasts are capped at `max_growth` times the network's
    daily peak, because a trend fitted to very few admissions can diverge.
    """
    day = F.col("admission_date")
    daily_counts = materialize(
        facts.groupBy("hospital_id", day).count(), "daily-admissions"
    )
    forecast_end = get_latest_admission_date(daily_counts)
    forecast_start = F.date_sub(forecast_end, horizon_days - 1)
    years_ago = F.datediff(forecast_start, day) / _DAYS_PER_YEAR
    history = daily_counts.filter(day < forecast_start)

    recent_volume = F.sum(
        F.col("count") * _decay_weight(years_ago, _SHARE_HALF_LIFE_YEARS)
    )
    span_years = F.percentile(years_ago, 1 - _STRAY_SHARE, F.col("count"))
    span_days = F.max(F.datediff(forecast_start, day))
    network_volume, history_years, history_days = history.agg(
        recent_volume, span_years, span_days
    ).first()
    expected = F.lit(0.0)
    if network_volume:
        features = [(F.weekday(day) == weekday).cast("double") for weekday in range(6)]
        features.append((years_ago > history_years).cast("double"))
        if history_years >= min_seasonal_years:
            features.append(F.least(years_ago, F.lit(history_years)))
            features += [
                fn(years_ago * math.tau * n) for n in (1, 2) for fn in (F.sin, F.cos)
            ]
        totals = _aggregate_network_totals(history, forecast_start, history_days)
        network_forecast = _forecast_network_admissions(
            totals, features, years_ago, max_growth
        )
        expected = F.round(network_forecast * F.col("volume") / network_volume, 6)

    return (
        history.groupBy("hospital_id")
        .agg(recent_volume.alias("volume"))
        .withColumn(
            "admission_date", F.explode(F.sequence(forecast_start, forecast_end))
        )
        .join(
            daily_counts.filter(day >= forecast_start),
            ["hospital_id", "admission_date"],
            "left",
        )
        .select(
            "hospital_id",
            day.alias("forecast_date"),
            zero_if_null("count").alias("actual_admissions"),
            expected.alias("expected_admissions"),
        )
    )


def _aggregate_network_totals(
    history: DataFrame, forecast_start: Column, n_days: int
) -> DataFrame:
    """Return zero-filled daily admissions, as `label`, for the `n_days` before `forecast_start`."""
    date_spine = history.sparkSession.range(1, n_days + 1).select(
        F.date_sub(forecast_start, F.col("id").cast("int")).alias("admission_date"),
        F.lit(0),
    )
    totals = (
        history.select("admission_date", "count")
        .union(date_spine)
        .groupBy("admission_date")
        .agg(F.sum("count").cast("double").alias("label"))
    )
    return materialize(totals, "network-admissions")


def _forecast_network_admissions(
    totals: DataFrame, features: list[Column], years_ago: Column, max_growth: float
) -> Column:
    """Return an expression for the expected network-wide admissions on `admission_date`."""
    train_df = totals.select(
        "label",
        array_to_vector(F.array(*features)).alias("features"),
        _decay_weight(years_ago, _PATTERN_HALF_LIFE_YEARS).alias("weight"),
    )
    estimator = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=1e-4
    )
    prediction = F.exp(linear_score(estimator.fit(train_df), features))

    recency_weight = _decay_weight(years_ago, _LEVEL_HALF_LIFE_YEARS)
    scale, peak_admissions = totals.agg(
        F.sum(F.col("label") * recency_weight) / F.sum(prediction * recency_weight),
        F.max("label"),
    ).first()
    return F.least(scale * prediction, F.lit(max_growth * peak_admissions))


def _decay_weight(years_ago: Column, half_life: float) -> Column:
    return F.greatest(F.pow(0.5, years_ago / half_life), F.lit(1e-9))
