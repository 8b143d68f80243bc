"""Linear models over numeric features and categorical features of any cardinality."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.sources.scratch import materialize

# Target encoding smoothing: the pseudocount that shrinks a category's mean towards the global mean.
_PRIOR_ROWS = 30
_RIDGE_PENALTY = 1e-4
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class FeatureSpec:
    """Model input features. Numeric features must be non-null; null is a valid category."""

    numbers: Mapping[str, Column]
    categories: Mapping[str, Column]


def with_estimate(
    df: DataFrame, train_df: DataFrame, label: Column, spec: FeatureSpec
) -> DataFrame:
    """Add a least-squares `estimate` of `label`, clipped to its range in the training data.

    The estimate is 0 if there is no training data.
    """
    estimator = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
    scored, min_label, max_label = _fit_and_score(df, train_df, label, spec, estimator)
    estimate = F.greatest(
        F.least("score", F.lit(max_label or 0.0)), F.lit(min_label or 0.0)
    )
    return scored.withColumn("estimate", estimate)


def with_probability(
    df: DataFrame, train_df: DataFrame, outcome: Column, spec: FeatureSpec
) -> DataFrame:
    """Add the `probability` of `outcome`. It is 0.5 unless the training data has both classes."""
    estimator = LogisticRegression(regParam=_RIDGE_PENALTY, tol=_TOLERANCE)
    scored, _, _ = _fit_and_score(df, train_df, outcome, spec, estimator)
    return scored.withColumn("probability", 1 / (1 + F.exp(-F.col("score"))))


def linear_score(model, features: list[Column]) -> Column:
    """Return a fitted model's linear predictor as a column expression, avoiding feature vectors."""
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(float(model.intercept)))


def _fit_and_score(
    df: DataFrame, train_df: DataFrame, label: Column, spec: FeatureSpec, estimator
) -> tuple[DataFrame, float | None, float | None]:
    """Fit `estimator` and return `df` with a linear `score`, plus the min and max training label.

    Categories are target encoded as effects: the difference between the category's mean label and
    the global mean. Effects are joined from a lookup table, so no vocabulary is collected to the
    driver.
    """
    train_df = train_df.withColumn("label", label.cast("double"))
    mean, min_label, max_label = train_df.agg(
        F.avg("label"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return df.withColumn("score", F.lit(0.0)), min_label, max_label

    levels = {
        name: F.xxhash64(F.lit(name), value) for name, value in spec.categories.items()
    }
    effects = materialize(
        train_df.select(F.explode(F.array(*levels.values())).alias("level"), "label")
        .groupBy("level")
        .agg(
            (F.sum(F.col("label") - mean) / (F.count("*") + _PRIOR_ROWS)).alias(
                "effect"
            )
        ),
        "category-effects",
    )

    def with_effects(input_df: DataFrame) -> DataFrame:
        for name, level in levels.items():
            lookup = effects.toDF("level", f"{name}_effect")
            input_df = input_df.withColumn("level", level).join(lookup, "level", "left")
        return input_df

    features = [column.cast("double") for column in spec.numbers.values()]
    features += [F.coalesce(f"{name}_effect", F.lit(0.0)) for name in levels]
    vectors = array_to_vector(F.array(*features)).alias("features")
    model = estimator.fit(with_effects(train_df).select("label", vectors))
    return (
        with_effects(df).withColumn("score", linear_score(model, features)),
        min_label,
        max_label,
    )
