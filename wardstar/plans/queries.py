"""Queries that run the load plans on a scratch copy of a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.folders import read_feed, read_table, create_scratch_warehouse
from wardstar.plans import lenient
from wardstar.schemas import FACTS, RAW, STAGING, UPLOAD_FILES
from wardstar.sources.scratch import new_scratch_path
from wardstar.sources.tables import repartition_if_few_splits
from wardstar.warehouse import retraction
from wardstar.warehouse.facts import with_members
from wardstar.warehouse.tables import Warehouse


def run_etl_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every raw batch, quarantining bad rows instead of failing, and return batch metrics.

    Incomplete lines are kept. Rows without an admission date add dimension members but no fact.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    return lenient.load_leniently(read_feed(spark, data_dir), warehouse.path).select(
        "batch_id",
        "lines_read",
        "wide_lines",
        "conflict_rows",
        "staged",
        "undated",
        "inserted",
        "skipped",
        "inserted_billing",
    )
