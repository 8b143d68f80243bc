"""Filtering on columns that are costly to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows for which `condition` holds, testing it exactly here in the plan.

    `where` is pushed below the projections that feed it, with a copy of each column's whole
    definition, so cleaning would run several times per row. A generator stays where it is put.
    """
    once_if_kept = F.explode(F.when(condition, F.array(F.lit(True))))
    return rows.withColumn("_kept", once_if_kept).drop("_kept")
