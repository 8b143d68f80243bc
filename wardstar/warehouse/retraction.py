"""Roll back an incorrectly loaded batch from the star schema, regardless of later loads."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.keys import has_patient_identity, is_digest, match_key
from wardstar.operators.joins import broadcast_if_small, prefilter_by_keys
from wardstar.schemas import (
    DIMENSIONS,
    FACTS,
    ID,
    INSURERS,
    LOADED_ROWS,
    NAMED_DIMENSIONS,
    PATIENT_FIELDS,
    PATIENT_HISTORY,
    PATIENT_UPDATES,
    PATIENTS,
    STAR_TABLES,
    UNKNOWN_ID,
    Table,
)
from wardstar.session import run_concurrently
from wardstar.sources.scratch import materialize, materialize_with_count, scratch_scope
from wardstar.sources.store import Content
from wardstar.warehouse.facts import build_new_facts, with_packed_key, with_unpacked_key
from wardstar.warehouse.members import (
    Members,
    as_patient_updates,
    as_dimension_rows,
    staged_key,
    stored_key,
    gather_members,
)
from wardstar.warehouse.tables import FACT_SORT_COLUMNS, Warehouse

_KEY = "source_admission_id"


def retract_batch(spark: SparkSession, warehouse_path: str, batch_id: int) -> bool:
    """Roll back a batch from the star schema in one commit. Return whether it had been loaded.

    A fact or member inserted by the batch is reassigned to the earliest other batch that also
    contains it: it keeps its id and takes that batch's values. If there is no such batch, it is
    deleted. Patients revert to their values from the remaining batches, or from before any load.
    Staging and the outcome log are unchanged. Retracting a batch that was never loaded, or is
    already retracted, is a no-op.

    Only directories that contain a changed row are rewritten.
    """
    warehouse = Warehouse(spark, warehouse_path)
    is_retracted = F.col("batch_id") == batch_id
    history_df = warehouse.read(LOADED_ROWS)
    retracted_df = history_df.filter(is_retracted)
    remaining_df = history_df.filter(~is_retracted)
    if retracted_df.isEmpty():
        return False

    with scratch_scope(warehouse.spark):
        members = _get_remaining_members(warehouse, batch_id, remaining_df)
        reassigned_df = members.rows.filter("is_inherited")
        replacements = {
            dimension: as_dimension_rows(dimension, reassigned_df)
            for dimension in DIMENSIONS
        }
        facts_df = _build_reassigned_facts(warehouse, batch_id, remaining_df, members)
        facts_df = facts_df.unionByName(
            _reset_orphaned_facts(warehouse, batch_id, reassigned_df)
        )
        replacements[FACTS] = materialize(facts_df, "replaced-facts")
        replacements[LOADED_ROWS] = history_df.limit(0)

        updates = _build_patient_rollback_updates(warehouse, retracted_df, members)
        write_tasks = [
            partial(_rewrite_table_content, warehouse, is_retracted, *r)
            for r in replacements.items()
        ]
        write_tasks.append(
            partial(warehouse.store.write, PATIENT_UPDATES.name, updates)
        )
        *contents, updates = run_concurrently(warehouse.spark, write_tasks)
    appends = {PATIENT_UPDATES: updates, PATIENT_HISTORY: updates}
    warehouse.commit(None, appends, dict(zip(replacements, contents)))
    return True


def get_retraction_outcomes(
    before: Warehouse, after: Warehouse, batch_id: int | None
) -> DataFrame:
    """Return the new batch and values of each fact and member a batch added (nulls if deleted)."""
    outcome_dfs = []
    for table in STAR_TABLES:
        key_col = _KEY if table is FACTS else table.natural_key
        inserted_df = before.read(table).filter(F.col("batch_id") == F.lit(batch_id))
        inserted_df = inserted_df.select(
            F.lit(table.name).alias("table_name"), match_key(key_col), table.id
        )
        current_df = after.read(table).filter(F.isnotnull("batch_id"))
        output_cols = [
            F.col("batch_id").alias("heir_batch_id"),
            F.col(key_col).alias("stored_key"),
        ]
        if table is FACTS:
            # Fact ids are assigned batch by batch, so this range includes few other facts.
            min_id, max_id = inserted_df.agg(F.min(FACTS.id), F.max(FACTS.id)).first()
            current_df = current_df.filter(
                F.col(FACTS.id).between(F.lit(min_id), F.lit(max_id))
            )
            current_df = current_df.join(
                after.read(INSURERS).select(*INSURERS.columns), INSURERS.id, "left"
            )
            output_cols += [
                "discharge_date",
                "age_at_admission",
                "medication",
                "insurance_provider",
            ]
        inserted_df = inserted_df.toDF("table_name", "key_text", table.id)
        outcome_dfs.append(
            inserted_df.join(
                current_df.select(table.id, *output_cols), table.id, "left"
            ).drop(table.id)
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), outcome_dfs)


def _get_remaining_members(
    warehouse: Warehouse, batch_id: int, remaining_df: DataFrame
) -> Members:
    """Return the members other batches reference. `is_inherited` flags those this batch added."""
    dimension_dfs = {dimension: warehouse.read(dimension) for dimension in DIMENSIONS}
    source_batches = (
        df.select(F.lit(dimension.name), dimension.id, "batch_id").filter(
            F.isnotnull("batch_id")
        )
        for dimension, df in dimension_dfs.items()
    )
    source_batches = reduce(DataFrame.union, source_batches).toDF(
        "table_name", "member_id", "origin"
    )
    is_reassigned = F.col("origin").eqNullSafe(batch_id)
    row_count, digest_count = remaining_df.agg(
        F.count("*"), F.count_if(is_digest(F.col(_KEY)))
    ).first()
    members_df = (
        gather_members(
            (
                with_packed_key(remaining_df)
                if digest_count == row_count
                else remaining_df
            ),
            row_count,
            dimension_dfs,
        )
        .join(source_batches, ["table_name", "member_id"], "left")
        .filter(F.isnotnull("member_id") & (~is_reassigned | F.isnotnull("batch_id")))
        .withColumn("is_inherited", is_reassigned)
        .withColumn(
            "batch_id",
            F.when(is_reassigned, F.col("batch_id")).otherwise(F.col("origin")),
        )
    )
    members_df = materialize(members_df, "remaining-members")
    counts = dict(members_df.groupBy("table_name").count().collect())
    return Members(
        members_df, {}, {d: counts.get(d.name, 0) for d in NAMED_DIMENSIONS}, 0
    )


def _build_reassigned_facts(
    warehouse: Warehouse, batch_id: int, remaining_df: DataFrame, members: Members
) -> DataFrame:
    """Rebuild each retracted fact from the earliest remaining batch that would have loaded it."""
    retracted_keys_df = (
        warehouse.read(FACTS)
        .filter(F.col("batch_id") == batch_id)
        .select(_KEY, FACTS.id)
    )
    dated_df = remaining_df.filter(F.isnotnull("date_of_admission"))
    matched_df = with_packed_key(dated_df).join(
        with_packed_key(retracted_keys_df), _KEY
    )
    assignments_df = matched_df.groupBy(_KEY, FACTS.id).agg(
        F.min("batch_id").alias("batch_id")
    )
    assignments_df, row_count = materialize_with_count(
        with_unpacked_key(assignments_df), "inherited-ids"
    )
    candidates_df = prefilter_by_keys(
        remaining_df, F.col(_KEY), assignments_df.select(_KEY), row_count
    )
    # Deduplicate, because a batch that was loaded twice appears twice in the load history.
    return build_new_facts(candidates_df, assignments_df, members).dropDuplicates(
        [FACTS.id]
    )


def _reset_orphaned_facts(
    warehouse: Warehouse, batch_id: int, reassigned_df: DataFrame
) -> DataFrame:
    """Return other batches' orphaned facts, with the patient id reset to the unknown member.

    A fact is orphaned if its patient would not have existed as of its batch. A row with an
    incomplete identity can match an existing patient but never inserts one. Doctors, hospitals and
    insurers are unaffected, because any row that matches one would also have inserted it.
    """
    assignments_df = as_dimension_rows(PATIENTS, reassigned_df).select(
        PATIENTS.id, F.col("batch_id").alias("heir")
    )
    retracted_ids_df = (
        warehouse.read(PATIENTS)
        .filter(F.col("batch_id") == batch_id)
        .select(PATIENTS.id)
    )
    assignments_df, row_count = materialize_with_count(
        retracted_ids_df.join(assignments_df, PATIENTS.id, "left"), "heirs"
    )
    return (
        warehouse.read(FACTS)
        .filter(F.col("batch_id") != batch_id)
        .transform(with_packed_key)
        .join(broadcast_if_small(assignments_df, row_count), PATIENTS.id)
        .filter("heir IS NULL OR heir > batch_id")
        .withColumn(PATIENTS.id, F.lit(UNKNOWN_ID).cast(ID))
        .drop("heir")
        .transform(with_unpacked_key)
    )


def _build_patient_rollback_updates(
    warehouse: Warehouse, retracted_df: DataFrame, members: Members
) -> DataFrame:
    """Build updates that restore the retracted batch's patients to their values without it."""
    affected_keys_df = retracted_df.filter(has_patient_identity()).select(
        staged_key(PATIENTS), "batch_id"
    )
    patients_df = members.rows.filter(
        (F.col("table_name") == PATIENTS.name) & F.isnotnull("name")
    )
    latest_df = patients_df.select(
        "match_key",
        F.when(F.col("is_inherited"), F.col("name")).alias("respelled"),
        F.struct(*PATIENT_FIELDS).alias("latest"),
    )
    original_values = warehouse.read(PATIENT_HISTORY).groupBy(PATIENTS.id)
    original_values = original_values.agg(
        F.min_by("previous", "revision").alias("original")
    )
    restored_df = (
        warehouse.read(PATIENTS)
        .select(*PATIENTS.columns, stored_key(PATIENTS))
        .join(affected_keys_df.distinct(), "match_key")
        .join(latest_df, "match_key", "left")
        .join(original_values, PATIENTS.id, "left")
        .withColumn("new", F.coalesce("latest", "original", F.struct(*PATIENT_FIELDS)))
        .withColumn(PATIENTS.natural_key, F.coalesce("respelled", PATIENTS.natural_key))
    )
    return as_patient_updates(restored_df, warehouse.next_revision)


def _rewrite_table_content(
    warehouse: Warehouse, is_retracted: Column, table: Table, replacements_df: DataFrame
) -> Content:
    """Rewrite affected directories, deleting retracted rows and applying replacements by id."""
    store = warehouse.store
    content = warehouse.content(table)
    replaced_ids_df = replacements_df.select(table.id, F.lit(True).alias("is_replaced"))
    should_remove = (is_retracted | F.col("is_replaced")).eqNullSafe(True)

    stored_df = store.scan(content).withColumn("folder", content.folder_of_row())
    affected = (
        stored_df.join(replaced_ids_df, table.id, "left")
        .filter(should_remove)
        .select("folder")
        .distinct()
    )
    affected = Content(
        content.schema, tuple(folder for (folder,) in affected.collect())
    )
    if not affected.folders:
        return content
    retained_df = store.scan(affected).filter(~is_retracted.eqNullSafe(True))
    retained_df = (
        retained_df.join(replaced_ids_df, table.id, "left")
        .filter(~should_remove)
        .drop("is_replaced")
    )
    merged_df = retained_df.unionByName(replacements_df)
    if table is FACTS:
        # As in a load, sorting within each file is sufficient and avoids a shuffle.
        merged_df = merged_df.sortWithinPartitions(*FACT_SORT_COLUMNS)
    return content - affected + store.write(table.name, merged_df)
