"""Look up, insert and update the dimension members referenced by staged rows.

Staged rows carry a `batch_id`. A single aggregation handles any number of batches and all four
dimensions, and gives the same result as loading the batches sequentially.

A doctor, hospital or insurer is inserted with the minimum spelling and coordinate pair from the
first batch that contains the name. A patient is inserted with the source id of their latest visit
in their first batch, and always has the attributes of their latest visit in their last batch.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wardstar.functions.keys import has_patient_identity, match_key, patient_source_id
from wardstar.functions.measures import coordinate_pair
from wardstar.functions.text import is_blank
from wardstar.operators.joins import fits_broadcast, prefilter_by_keys
from wardstar.operators.numbering import number_rows
from wardstar.schemas import (
    DIMENSIONS,
    HOSPITALS,
    ID,
    NAMED_DIMENSIONS,
    PATIENT_FIELDS,
    PATIENT_VALUES,
    PATIENTS,
    UNKNOWN_ID,
    Dimension,
    Table,
)
from wardstar.sources.scratch import materialize
from wardstar.warehouse.patients import latest_visit_ordering

# Estimated broadcast size of one name, as a multiple of the size of a numeric key.
_KEYS_PER_NAME = 4


@dataclass(frozen=True)
class Members:
    """Dimension members referenced by staged rows, in the `gather_members` schema, with ids.

    `by_hash` means the names have no hash collisions, so their hashes can serve as join keys.
    """

    rows: DataFrame
    new_counts: Mapping[Dimension, int]
    named_counts: Mapping[Dimension, int]
    outdated_count: int
    by_hash: bool = False

    def added_to(self, dimension: Dimension) -> DataFrame:
        """Return the rows to insert into a dimension."""
        return as_dimension_rows(dimension, self.rows.filter(F.isnotnull("batch_id")))

    def patient_updates(self, patients_df: DataFrame, revision: int) -> DataFrame:
        """Return `PATIENT_UPDATES` rows for stored patients whose staged attributes differ."""
        outdated_df = self.rows.filter("is_outdated")
        updates_df = outdated_df.select(
            "match_key", F.struct(*PATIENT_FIELDS).alias("new"), "last_batch_id"
        )
        candidates_df = prefilter_by_keys(
            patients_df,
            stored_key(PATIENTS),
            updates_df.select("match_key"),
            self.outdated_count,
        )
        changed_df = candidates_df.select("*", stored_key(PATIENTS)).join(
            updates_df, "match_key"
        )
        changed_df = changed_df.filter(F.struct(*PATIENT_FIELDS) != F.col("new"))
        return as_patient_updates(
            changed_df.withColumn("batch_id", F.col("last_batch_id")), revision
        )

    @property
    def small_dimensions(self) -> list[Dimension]:
        """Dimensions with few enough referenced members for a broadcast join."""
        size_factor = 1 if self.by_hash else _KEYS_PER_NAME
        return [
            d
            for d, count in self.named_counts.items()
            if fits_broadcast(count * size_factor)
        ]

    def with_keys(self, staged_df: DataFrame) -> DataFrame:
        """Add a join key for each dimension, so its source columns can be dropped early."""
        key_cols = {
            f"{d.name}_key": F.concat(F.lit(d.name), staged_key(d)) for d in DIMENSIONS
        }
        return staged_df.withColumns(key_cols).withColumns(
            {n: self._key(F.col(n)) for n in key_cols}
        )

    def with_ids(self, df: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
        """Add member ids to the output of `with_keys`. Unmatched rows get the unknown member."""
        broadcast_dimensions = self.small_dimensions
        broadcast_df = F.broadcast(self._lookup(broadcast_dimensions))
        for dimension in dimensions:
            lookup_df = (
                broadcast_df
                if dimension in broadcast_dimensions
                else self._lookup([dimension])
            )
            join_condition, member_id = _lookup_columns(dimension)
            df = df.alias("staged").join(lookup_df, join_condition, "left")
            df = df.select("staged.*", member_id)
        return df

    def _lookup(self, dimensions: Sequence[Dimension]) -> DataFrame:
        members_df = self.rows.filter(
            F.col("table_name").isin([d.name for d in dimensions])
        )
        join_key = self._key(F.concat("table_name", "match_key")).alias("member")
        return members_df.select(
            join_key, "member_id", F.col("batch_id").alias("added_by")
        )

    def _key(self, name: Column) -> Column:
        return F.when(name.isNotNull(), F.xxhash64(name)) if self.by_hash else name


@cache
def staged_key(dimension: Dimension) -> Column:
    """Return the `match_key` expression that links a staged row to a dimension member."""
    natural_key = (
        patient_source_id()
        if dimension is PATIENTS
        else F.col(dimension.staged_fields[0])
    )
    return match_key(natural_key).alias("match_key")


@cache
def stored_key(dimension: Dimension) -> Column:
    """Return the `match_key` expression for a stored dimension member."""
    return match_key(dimension.natural_key).alias("match_key")


def get_lowest_member_ids(stored_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the lowest id per `match_key`, so duplicate names resolve to the oldest member."""
    return stored_df.groupBy(stored_key(dimension)).agg(
        F.min(dimension.id).alias(dimension.id)
    )


def gather_members(
    staged_df: DataFrame, row_count: int, dimension_dfs: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Aggregate the `row_count` staged rows to one row per `table_name` and `match_key`.

    Each row has the stored `member_id`, if any, and the member's staged values: its first
    `batch_id`, its `name` in that batch, and its other attributes. These are null for an invalid
    key, such as an empty name. `is_outdated` flags stored patients whose attributes differ.
    """
    name_structs, patient_cols, agg_exprs, output_cols = (
        _build_member_aggregation_columns()
    )
    names_df = staged_df.select("batch_id", F.inline(name_structs))
    visits_df = staged_df.select(*patient_cols)
    keys_df = names_df.select(match_key("name")).union(visits_df.select("match_key"))
    stored_df = reduce(
        DataFrame.union,
        (_select_stored_member_records(df, d) for d, df in dimension_dfs.items()),
    )
    stored_df = prefilter_by_keys(
        stored_df, F.col("match_key"), keys_df, row_count * len(DIMENSIONS)
    )
    return (
        names_df.groupBy("table_name", "name", "pair")
        .agg(F.min("batch_id").alias("batch_id"))
        .withColumn("match_key", match_key("name"))
        .unionByName(visits_df, allowMissingColumns=True)
        .filter(
            F.col("table_name").isin([dimension.name for dimension in dimension_dfs])
        )
        .unionByName(stored_df, allowMissingColumns=True)
        .groupBy("table_name", "match_key")
        .agg(*agg_exprs)
        .filter("is_staged AND match_key IS NOT NULL")
        .select(*output_cols)
    )


def resolve_members(
    staged_df: DataFrame,
    row_count: int,
    dimension_dfs: Mapping[Dimension, DataFrame],
    highest_ids: Mapping[Table, int],
) -> Members:
    """Resolve each referenced member to its stored id, or assign a new id above the highest.

    Only new members keep the `batch_id` that introduced them.
    """
    table_filters = {
        d: F.col("table_name") == d.name
        for d in sorted(DIMENSIONS, key=lambda d: d.name)
    }
    is_new = F.isnotnull("batch_id")
    observation = Observation()
    members_df = gather_members(staged_df, row_count, dimension_dfs)
    members_df = members_df.withColumn(
        "batch_id", F.when(F.isnull("member_id"), F.col("batch_id"))
    )
    members_df = members_df.observe(
        observation,
        *(
            F.count_if(is_new & table_filter).alias(d.name)
            for d, table_filter in table_filters.items()
        ),
        *(F.count_if(table_filters[d]).alias(f"named_{d.name}") for d in DIMENSIONS),
        F.count_if("is_outdated").alias("outdated"),
    )
    members_df = materialize(members_df, "members")
    counts = observation.get

    resolved_df = members_df.filter(F.isnotnull("member_id"))
    new_counts = {dimension: counts[dimension.name] for dimension in table_filters}
    if any(new_counts.values()):
        # Number all new members in one pass, ordered by table, then offset the ids per table.
        id_offsets, cumulative_count = [], 0
        for dimension, table_filter in table_filters.items():
            id_offsets.append(
                F.when(table_filter, highest_ids.get(dimension, 0) - cumulative_count)
            )
            cumulative_count += new_counts[dimension]
        new_df = number_rows(
            members_df.filter(is_new),
            ["table_name", "batch_id", "match_key"],
            "member_id",
        )
        resolved_df = resolved_df.union(
            new_df.withColumn("member_id", F.col("member_id") + F.coalesce(*id_offsets))
        )
    referenced_counts = {d: counts[f"named_{d.name}"] for d in DIMENSIONS}
    exceeds_broadcast_limit = not fits_broadcast(
        sum(referenced_counts.values()) * _KEYS_PER_NAME
    )
    use_hash_keys = exceeds_broadcast_limit and _has_no_hash_collisions(members_df)
    return Members(
        resolved_df, new_counts, referenced_counts, counts["outdated"], use_hash_keys
    )


def find_coordinate_conflicts(
    staged_df: DataFrame, hospitals_df: DataFrame
) -> DataFrame:
    """Return the `match_key` of each new hospital with conflicting complete coordinate pairs."""
    by_hospital = staged_df.filter(~is_blank(F.col("hospital"))).groupBy(
        staged_key(HOSPITALS)
    )
    conflicts_df = by_hospital.agg(
        F.count_distinct(coordinate_pair()).alias("sites")
    ).filter("sites > 1")
    return conflicts_df.join(
        hospitals_df.select(stored_key(HOSPITALS)), "match_key", "left_anti"
    )


def as_dimension_rows(dimension: Dimension, members_df: DataFrame) -> DataFrame:
    """Filter gathered members to one dimension and select its stored columns."""
    dimension_df = members_df.filter(F.col("table_name") == dimension.name)
    renamed_df = dimension_df.withColumnsRenamed(
        {"member_id": dimension.id, "name": dimension.natural_key}
    )
    return renamed_df.select(*dimension.columns, "batch_id")


def as_patient_updates(patients_df: DataFrame, revision: int) -> DataFrame:
    """Convert patients with `new` values and a source `batch_id` to `PATIENT_UPDATES` rows."""
    return patients_df.select(
        PATIENTS.id,
        PATIENTS.natural_key,
        "new.*",
        F.lit(revision).cast(ID).alias("revision"),
        "batch_id",
        F.struct(*PATIENT_FIELDS).alias("previous"),
    )


@cache
def _lookup_columns(dimension: Dimension) -> tuple[Column, Column]:
    """Return the join condition and the member id as of the row's batch, or the unknown id."""
    join_condition = F.col("member") == F.col(f"{dimension.name}_key")
    exists_as_of_batch = F.isnull("added_by") | (F.col("added_by") <= F.col("batch_id"))
    member_id = F.coalesce(
        F.when(exists_as_of_batch, F.col("member_id")), F.lit(UNKNOWN_ID)
    )
    return join_condition, member_id.alias(dimension.id)


def _has_no_hash_collisions(members_df: DataFrame) -> bool:
    hash_groups = members_df.groupBy(F.xxhash64(F.concat("table_name", "match_key")))
    return hash_groups.count().filter("count > 1").isEmpty()


def _select_stored_member_records(
    stored_df: DataFrame, dimension: Dimension
) -> DataFrame:
    patient_values = F.struct(*PATIENT_FIELDS) if dimension is PATIENTS else F.lit(None)
    return stored_df.select(
        F.lit(dimension.name).alias("table_name"),
        stored_key(dimension),
        F.col(dimension.id).alias("member_id"),
        patient_values.cast(PATIENT_VALUES).alias("stored"),
    )


@cache
def _build_member_aggregation_columns() -> (
    tuple[Column, list[Column], list[Column], list[Column]]
):
    """Build the `gather_members` expressions. Cached because this takes hundreds of JVM calls."""
    name_structs = (
        F.struct(
            F.lit(dimension.name).alias("table_name"),
            F.col(dimension.staged_fields[0]).alias("name"),
            F.when(F.lit(dimension is HOSPITALS), coordinate_pair()).alias("pair"),
        )
        for dimension in NAMED_DIMENSIONS
    )
    visit = F.struct(
        latest_visit_ordering(), F.struct(*PATIENT_FIELDS).alias("patient")
    )
    patient_cols = [
        F.lit(PATIENTS.name).alias("table_name"),
        staged_key(PATIENTS),
        F.col("batch_id"),
        F.when(has_patient_identity(), patient_source_id()).alias("name"),
        visit.alias("visit"),
    ]

    def min_valid_struct(
        *order_cols: Column | str, dimension: Dimension | None = None
    ) -> Column:
        is_eligible = ~is_blank(F.col("name"))
        if dimension:
            is_eligible &= F.col("table_name") == dimension.name
        return F.min(F.when(is_eligible, F.struct(*order_cols)))

    agg_exprs = [
        min_valid_struct("batch_id", "visit", "name").alias("first"),
        min_valid_struct(
            F.bitwise_not("batch_id").alias("recency"), "visit", dimension=PATIENTS
        ).alias("last"),
        min_valid_struct(
            "batch_id", F.isnull("pair"), "pair", dimension=HOSPITALS
        ).alias("site"),
        F.min("member_id").alias("member_id"),
        F.array(F.min("stored"), F.max("stored")).alias("stored"),
        (F.count("batch_id") > 0).alias("is_staged"),
    ]
    latest_values = F.col("last.visit.patient")
    is_outdated = (F.col("stored")[0] != latest_values) | (
        F.col("stored")[1] != latest_values
    )
    output_cols = [
        *map(
            F.col,
            ["table_name", "match_key", "member_id", "first.batch_id", "first.name"],
        ),
        *map(F.col, ["last.visit.patient.*", "site.pair.*"]),
        F.bitwise_not("last.recency").alias("last_batch_id"),
        is_outdated.alias("is_outdated"),
    ]
    return F.array(*name_structs), patient_cols, agg_exprs, output_cols
