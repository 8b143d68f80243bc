"""Upserts on plain Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.measures import all_of
from wardstar.operators.joins import filter_new_rows
from wardstar.operators.numbering import highest_id, number_rows


def merge(
    target: DataFrame,
    source: DataFrame,
    key: str,
    update_cols: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Upsert `source`, which must be unique on `key`, into `target` and return the full result.

    Matched rows take `update_cols` from the source and keep their other columns. Unmatched source
    rows are inserted with the next available ids. `change_type` is `inserted`, `updated` or
    `unchanged`.

    Uses a left join and an anti-join instead of a full outer join, which Spark can neither
    broadcast nor split on a skewed key.
    """
    incoming = source.select(key, F.struct(*update_cols).alias("_incoming"))
    same_values = all_of(
        F.col(name).eqNullSafe(F.col("_incoming")[name]) for name in update_cols
    )
    changed = F.isnotnull("_incoming") & ~same_values
    values = {
        c: F.when(changed, F.col("_incoming")[c]).otherwise(F.col(c))
        for c in update_cols
    }
    updated_target = (
        target.join(incoming, key, "left")
        .withColumns(
            values | {"change_type": F.when(changed, "updated").otherwise("unchanged")}
        )
        .select(*target.columns, "change_type")
    )
    inserts = number_rows(
        filter_new_rows(source, target, key), [key], id_col, highest_id(target, id_col)
    )
    return updated_target.unionByName(
        inserts.withColumn("change_type", F.lit("inserted"))
    )
