"""Entity resolution for duplicate patient records caused by typos or corrected attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.measures import has_known_members
from wardstar.operators.components import build_group_edges, with_component
from wardstar.operators.joins import with_group_totals
from wardstar.operators.near_text import find_one_edit_groups
from wardstar.schemas import PATIENT_FIELDS
from wardstar.sources.scratch import materialize
from wardstar.sources.tables import repartition_if_few_splits


def cluster_identities(patients: DataFrame) -> DataFrame:
    """Assign each patient record to a cluster of transitively matching records.

    Two records match, ignoring case, if they share a name and either gender or blood type, or if
    they share both attributes and their names have edit distance 1. Unnamed records never match.
    """
    records = patients.filter(has_known_members("patient_id"))
    normalized = records.filter(F.col("patient_name") != "").select(
        "patient_id", *(F.lower(field).alias(field) for field in PATIENT_FIELDS)
    )
    attributes = normalized.unpivot(
        ["patient_id", "patient_name"], None, "detail", "value"
    )
    name_edges = build_group_edges(
        attributes, "patient_id", ["patient_name", "detail", "value"]
    )

    # Records equal in all three fields are already connected, so deduplicate before fuzzy matching.
    deduped = normalized.groupBy(*PATIENT_FIELDS).agg(
        F.min("patient_id").alias("patient_id")
    )
    deduped = repartition_if_few_splits(materialize(deduped, "identities"))
    typos = find_one_edit_groups(
        deduped, "patient_id", "patient_name", ["gender", "blood_type"]
    )

    edges = name_edges.union(typos.select("hub", "patient_id"))
    return with_group_totals(
        with_component(records.select("patient_id"), "patient_id", edges),
        ["component"],
        F.min("patient_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
    ).drop("component")
