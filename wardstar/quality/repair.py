"""Repair violations of the unique and foreign key constraints that plain files don't enforce."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.keys import match_key
from wardstar.functions.measures import any_of
from wardstar.quality.constraints import missing_ids
from wardstar.schemas import DIMENSIONS, FACTS, UNKNOWN_ID, Dimension, Table
from wardstar.session import run_concurrently
from wardstar.sources.scratch import materialize
from wardstar.sources.tables import Star, literal_table
from wardstar.warehouse.members import stored_key
from wardstar.warehouse.tables import Warehouse


def repair(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the star schema and restore referential integrity in a single commit.

    Keys are compared ignoring case and trailing spaces. Among duplicates, the survivor is the
    unknown member if present, otherwise the row with the lowest id. Foreign keys are remapped from
    removed members to the survivor, and from missing members to the unknown member, which is added
    to any dimension that lacks it. Members without a name cannot be compared and are all kept.

    Returns one row per `table_name` with `rows_before`, the number of rows `removed`, the number
    of surviving facts `repointed`, and `rows_after`, which includes any added unknown member.
    """
    stored = warehouse.star()
    star = {table: _with_unknown_member(rows, table) for table, rows in stored.items()}
    business_key = match_key("source_admission_id")
    mark_duplicate_facts = partial(_with_survivor_id, star[FACTS], FACTS, business_key)
    facts, *dimension_plans = run_concurrently(
        warehouse.spark,
        [
            mark_duplicate_facts,
            *(partial(_plan_dimension_repair, star, d) for d in DIMENSIONS),
        ],
    )

    marked = {}
    for dimension, (members, id_mapping) in zip(DIMENSIONS, dimension_plans):
        marked[dimension] = members.withColumn("repointed", F.lit(False))
        facts = facts.join(id_mapping, dimension.id, "left")
    new_ids = {d.id: F.coalesce(f"new_{d.id}", d.id) for d in DIMENSIONS}
    is_repointed = any_of(F.isnotnull(f"new_{d.id}") for d in DIMENSIONS)
    marked[FACTS] = facts.withColumns(new_ids | {"repointed": is_repointed})

    warehouse.rewrite(
        {
            t: rows.filter(F.isnull("keeper")).select(*stored[t].columns)
            for t, rows in marked.items()
        }
    )
    return reduce(
        DataFrame.union,
        (_summarize_repair(table, rows) for table, rows in marked.items()),
    )


def _with_unknown_member(rows: DataFrame, table: Table) -> DataFrame:
    """Append the unknown member to a dimension that lacks it. `is_added` flags the new row."""
    rows = rows.withColumn("is_added", F.lit(False))
    if table is FACTS or not rows.filter(F.col(table.id) == UNKNOWN_ID).isEmpty():
        return rows
    seed = literal_table(rows.sparkSession, [table.unknown_member], table.schema)
    return rows.unionByName(
        seed.withColumn("is_added", F.lit(True)), allowMissingColumns=True
    )


def _plan_dimension_repair(
    star: Star, dimension: Dimension
) -> tuple[DataFrame, DataFrame]:
    """Return the members with `keeper`, and a mapping from duplicate or missing ids to new ids."""
    members = _with_survivor_id(star[dimension], dimension, stored_key(dimension))
    duplicates = members.filter(F.isnotnull("keeper")).select(dimension.id, "keeper")
    missing = missing_ids(star, dimension).withColumn("keeper", F.lit(UNKNOWN_ID))
    id_mapping = duplicates.union(missing).toDF(dimension.id, f"new_{dimension.id}")
    return members, materialize(id_mapping, "redirects")


def _with_survivor_id(rows: DataFrame, table: Table, key: Column) -> DataFrame:
    """Add `keeper`: the surviving row's id for a duplicate, or null for a row that is kept."""
    keyed = rows.withColumn("key", key)
    has_unknown = F.bool_or(F.col(table.id) == UNKNOWN_ID) & F.lit(table is not FACTS)
    survivor_id = F.when(has_unknown, UNKNOWN_ID).otherwise(F.min(table.id))
    groups = keyed.groupBy("key").agg(
        survivor_id.alias("keeper"), F.count("*").alias("rows")
    )
    duplicates = materialize(
        groups.filter(F.col("rows") > 1).drop("rows"), "repeated-keys"
    )
    return keyed.join(duplicates, "key", "left").withColumn(
        "keeper", F.nullif("keeper", table.id)
    )


def _summarize_repair(table: Table, marked: DataFrame) -> DataFrame:
    is_survivor = F.isnull("keeper")
    return marked.agg(
        F.lit(table.name).alias("table_name"),
        F.count_if(~F.col("is_added")).alias("rows_before"),
        F.count_if(~is_survivor).alias("removed"),
        F.count_if(is_survivor & F.col("repointed")).alias("repointed"),
        F.count_if(is_survivor).alias("rows_after"),
    )
