"""Synthetic data queries that derive sizes and names from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardstar.folders import read_table
from wardstar.schemas import RAW
from wardstar.sources.scratch import new_scratch_path
from wardstar.synthetic.generator import (
    generate_admission_lines,
    generate_hospital_catalogue,
)

_PLACE_COUNT = 8


def synth_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 32 synthetic hospitals, named after the first eight rows of `nation`."""
    nations = spark.read.parquet(f"{data_dir}/nation.parquet")
    return generate_hospital_catalogue(
        nations.orderBy("n_nationkey").limit(_PLACE_COUNT).select("n_name")
    )
