"""Hospital network analysis based on geographic proximity and patient transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.measures import has_known_members, safe_divide, total_or_zero
from wardstar.operators.components import with_component
from wardstar.operators.joins import with_group_totals
from wardstar.operators.near_places import find_proximity_edges
from wardstar.operators.pagerank import page_rank
from wardstar.reports.journeys import transfers
from wardstar.schemas import COORDINATE_FIELDS, FACTS, HOSPITALS
from wardstar.sources.scratch import materialize
from wardstar.sources.tables import Star


def cluster_into_regions(star: Star, radius_km: float = 50.0) -> DataFrame:
    """Cluster nearby hospitals transitively and compute each one's share of regional admissions."""
    geocoded = star[HOSPITALS].filter(
        has_known_members("hospital_id")
        & F.col("hospital_latitude").between(-90, 90)
        & F.col("hospital_longitude").between(-180, 180)
    )
    edges = find_proximity_edges(geocoded, "hospital_id", *COORDINATE_FIELDS, radius_km)
    volumes = (
        star[FACTS]
        .groupBy("hospital_id")
        .agg(F.count("*").alias("admissions"), F.sum("billing_amount").alias("billing"))
    )
    hospitals = with_component(geocoded.select("hospital_id"), "hospital_id", edges)
    hospitals = hospitals.join(volumes, "hospital_id", "left").fillna(0, "admissions")
    return with_group_totals(
        materialize(hospitals, "hospital-volumes"),
        ["component"],
        F.min("hospital_id").alias("region_id"),
        F.count("*").alias("region_hospitals"),
        F.sum("admissions").alias("region_admissions"),
        total_or_zero("billing").alias("region_billing"),
    ).select(
        "hospital_id",
        "region_id",
        "region_hospitals",
        "admissions",
        "region_admissions",
        "region_billing",
        safe_divide(F.col("admissions"), F.col("region_admissions")).alias(
            "admission_share"
        ),
    )


def rank_by_transfers(facts: DataFrame, iterations: int = 20) -> DataFrame:
    """Score hospitals by PageRank on the transfer graph to identify the main destinations."""
    edges = transfers(facts).select("from_hospital_id", "to_hospital_id", "transfers")
    ranked = page_rank(edges.toDF("source", "target", "weight"), iterations)
    return ranked.select(
        F.col("node").alias("hospital_id"),
        "score",
        F.col("received").alias("transfers_in"),
        F.col("sent").alias("transfers_out"),
    )
