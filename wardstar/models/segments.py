"""Groups of patients who use the hospitals in similar ways."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.measures import (
    is_discharged,
    has_known_members,
    zero_if_null,
    stay_days,
    total,
)
from wardstar.models.stays import plausible_age
from wardstar.schemas import FACTS, PATIENTS
from wardstar.sources.scratch import materialize
from wardstar.sources.tables import Star

# How a segment is described when it lies clearly below or above the average in a trait.
_FEATURE_LABELS = {
    "age": ("younger", "older"),
    "admissions": ("seldom admitted", "often admitted"),
    "mean_stay": ("short stays", "long stays"),
    "mean_billing": ("low bills", "high bills"),
}
_LABEL_Z_SCORE_THRESHOLD = 0.5
_MAX_Z_SCORE = 4.0
_CELLS_PER_STDDEV = 4
_GRID_PARTITIONS = 8


def cluster_patients(star: Star, count: int = 6, seed: int = 0) -> DataFrame:
    """One row per admitted patient, with their traits and one of `count` learned segments.

    Patients are counted into a fine grid over the standardised traits, and k-means runs on its
    cells. There are at most 33 ** 4 of them, so the iterations cost the same for any number of
    patients. Segments are numbered from the lowest bills to the highest.
    """
    profiles = materialize(_build_profiles(star[FACTS]), "patient-profiles")
    traits = _standardize_features(profiles)
    centres = [[0.0] * len(traits)]
    if not profiles.isEmpty():
        centres = sorted(
            _fit_cluster_centres(profiles, traits, count, seed), key=lambda c: c[::-1]
        )

    scored = profiles.withColumn("traits", F.array(*traits))
    distances = F.array(
        *(
            sum((F.get("traits", i) - x) ** 2 for i, x in enumerate(centre))
            for centre in centres
        )
    )
    nearest = F.array_position("distances", F.array_min("distances")).cast("int")
    descriptions = F.lit([_describe_segment(centre) for centre in centres])
    return (
        scored.withColumn("distances", distances)
        .withColumn("segment_id", nearest)
        .join(star[PATIENTS], "patient_id", "left")
        .select(
            "patient_id",
            "segment_id",
            F.element_at(descriptions, F.col("segment_id")).alias("segment"),
            F.lower("gender").alias("gender"),
            F.upper("blood_type").alias("blood_type"),
            *_FEATURE_LABELS,
            "total_billing",
        )
    )


def _build_profiles(facts: DataFrame) -> DataFrame:
    return (
        facts.filter(has_known_members("patient_id"))
        .groupBy("patient_id")
        .agg(
            F.avg(plausible_age()).alias("age"),
            F.count("*").alias("admissions"),
            F.avg(F.when(is_discharged(), stay_days())).alias("mean_stay"),
            F.avg("billing_amount").cast("double").alias("mean_billing"),
            total("billing_amount").alias("total_billing"),
        )
    )


def _standardize_features(profiles: DataFrame) -> list[Column]:
    """Each trait in standard deviations from its mean. An unknown trait counts as average."""
    traits = [
        F.col(name) if name == "age" else F.log1p(F.abs(name))
        for name in _FEATURE_LABELS
    ]
    moments = profiles.agg(
        *(F.struct(F.avg(t), F.stddev_pop(t)) for t in traits)
    ).first()
    scores = (
        zero_if_null((trait - (mean or 0.0)) / (deviation or 1.0))
        for trait, (mean, deviation) in zip(traits, moments)
    )
    limit = F.lit(_MAX_Z_SCORE)
    return [F.greatest(F.least(score, limit), -limit) for score in scores]


def _fit_cluster_centres(
    profiles: DataFrame, traits: list[Column], count: int, seed: int
) -> list[list[float]]:
    cell = F.array(*(F.rint(t * _CELLS_PER_STDDEV) / _CELLS_PER_STDDEV for t in traits))
    # A fixed layout makes the seeded start, and so the segments, the same on any cluster.
    cells = (
        profiles.groupBy(cell.alias("cell"))
        .count()
        .repartition(_GRID_PARTITIONS, "cell")
        .sortWithinPartitions("cell")
        .select(array_to_vector("cell").alias("features"), "count")
    )
    model = KMeans(k=count, seed=seed, weightCol="count").fit(cells)
    return [centre.tolist() for centre in model.clusterCenters()]


def _describe_segment(centre: list[float]) -> str:
    words = (
        pair[x > 0]
        for pair, x in zip(_FEATURE_LABELS.values(), centre)
        if abs(x) >= _LABEL_Z_SCORE_THRESHOLD
    )
    return ", ".join(words) or "average"
