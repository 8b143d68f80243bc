"""Entry points that run the network jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardstar.folders import read_star, read_table
from wardstar.networks import hospitals, identities
from wardstar.schemas import FACTS, PATIENTS


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient records that likely refer to the same person.

    Returns one row per record, with its cluster's lowest id and size.
    """
    return identities.cluster_identities(read_table(spark, data_dir, PATIENTS))


def hospital_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hospitals within 50 km of each other into regions, with each one's admission share.

    Region membership is transitive, and each region is identified by its lowest hospital id.
    """
    return hospitals.cluster_into_regions(read_star(spark, data_dir))


def transfer_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hospitals by their centrality in the patient transfer network.

    The score is PageRank after 20 iterations. A high score indicates a referral centre.
    """
    return hospitals.rank_by_transfers(read_table(spark, data_dir, FACTS))
