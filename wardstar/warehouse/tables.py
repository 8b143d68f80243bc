"""Warehouse storage: the staging table, four dimensions and the fact table."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardstar.functions.dates import is_in_months
from wardstar.functions.measures import stay_days
from wardstar.operators.incremental import extend
from wardstar.schemas import (
    FACTS,
    FLAG,
    ID,
    PATIENT_FIELDS,
    PATIENT_UPDATES,
    PATIENTS,
    LOAD_AUDIT_TABLES,
    STAR_TABLES,
    WAREHOUSE_TABLES,
    INTEGER,
    Dimension,
    Table,
    struct_of,
)
from wardstar.session import run_concurrently
from wardstar.sources.filesystem import FileSystem
from wardstar.sources.store import Content, TableStore
from wardstar.sources.tables import (
    COMPACT_WRITE_OPTIONS,
    Star,
    literal_table,
    table_path,
)

# Facts are sorted within each file so that Parquet can skip pages when filtering by month.
FACT_SORT_COLUMNS = ("key_fixes_date", "admission_date")


class Warehouse:
    """A consistent snapshot of the warehouse at `path`. Reopen it to see other writers' commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.store = TableStore(spark, path, COMPACT_WRITE_OPTIONS)
        self._highest_ids: dict[str, int] = dict(
            self.store.marks.get("highest_ids", {})
        )

    @property
    def path(self) -> str:
        return self.store.path

    @property
    def last_batch_id(self) -> int | None:
        """The highest batch id assigned so far, if any."""
        return self.store.marks.get("last_batch_id")

    @property
    def next_batch_id(self) -> int:
        return (self.last_batch_id or 0) + 1

    @property
    def next_revision(self) -> int:
        """A revision number greater than any stored in `PATIENT_UPDATES`."""
        return self.store.marks.get(
            "next_revision", len(self.content(PATIENT_UPDATES).folders)
        )

    def has(self, table: Table) -> bool:
        return table.name in self.store.tables

    def content(self, table: Table) -> Content:
        return Content(stored_schema(table)) + self.store.content(
            table.name, table.schema
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table's current rows. Rows inserted by a load carry its `batch_id`."""
        if table in WAREHOUSE_TABLES and not self.has(table):
            raise LookupError(
                f"no table {table.name} has been committed in {self.path}"
            )
        df = self.store.scan(self.content(table))
        if table is FACTS:
            return df.withColumn(
                "length_of_stay", F.coalesce("length_of_stay", stay_days())
            )
        if table is PATIENTS and self.content(PATIENT_UPDATES).folders:
            return _apply_patient_updates(df, self.read(PATIENT_UPDATES))
        return df

    def star(self) -> Star:
        return {table: self.read(table) for table in STAR_TABLES}

    def facts_that_may_be_of(self, month_starts: Iterable[date]) -> DataFrame:
        """Return facts whose business key could match a cleaned row admitted in the given months.

        Imported or caller-supplied keys imply no admission date, so they are always included.
        """
        is_candidate = F.isnull("key_fixes_date") | is_in_months(
            "admission_date", month_starts
        )
        return self.read(FACTS).filter(is_candidate)

    def highest_ids(self, tables: Sequence[Table]) -> dict[Table, int]:
        """Return each table's id high-water mark. Commits persist these to avoid rescanning."""
        uncached_tables = [
            table for table in tables if table.name not in self._highest_ids
        ]
        if uncached_tables:
            scans = (
                self.store.scan(self.content(t)).selectExpr(f"'{t.name}'", t.id)
                for t in uncached_tables
            )
            ids_df = (
                reduce(DataFrame.union, scans).toDF("table_name", "id").filter("id > 0")
            )
            max_ids = dict(ids_df.groupBy("table_name").max("id").collect())
            self._highest_ids |= {
                table.name: max_ids.get(table.name, 0) for table in uncached_tables
            }
        return {table: self._highest_ids[table.name] for table in tables}

    def added_since(self, snapshot: "Warehouse", table: Table) -> DataFrame:
        """Return rows written since an earlier snapshot, without scanning unchanged directories."""
        current = self.content(table)
        previous = snapshot.content(table)
        written_df = self.store.scan(current - previous)
        compacted = previous - current
        return (
            written_df.exceptAll(self.store.scan(compacted))
            if compacted.folders
            else written_df
        )

    def write(self, table: Table, rows: DataFrame) -> Content:
        """Write rows in the table's sort order, without committing them."""
        return self.store.write(table.name, _sort_if_fact_table(table, rows))

    def commit(
        self,
        batch_id: int | None,
        appends: Mapping[Table, Content],
        overwrites: Mapping[Table, Content],
        highest_ids: Mapping[Table, int] | None = None,
    ) -> None:
        """Atomically commit appends to some tables and overwrites of others."""
        contents = {table.name: content for table, content in overwrites.items()}
        for table, content in appends.items():
            contents[table.name] = extend(
                self.store, table.name, content, partial(_sort_if_fact_table, table)
            )
        batch_ids = (
            number for number in (batch_id, self.last_batch_id) if number is not None
        )
        updated_highest_ids = self._highest_ids | {
            table.name: n for table, n in (highest_ids or {}).items()
        }
        marks = {
            "last_batch_id": max(batch_ids, default=None),
            "next_revision": self.next_revision + 1,
        }
        self._commit(contents, updated_highest_ids, **marks)

    def compact(self, tables: Iterable[Table] = WAREHOUSE_TABLES) -> None:
        """Compact each table into one directory with all updates applied. Values are unchanged."""
        self.rewrite({table: self.read(table) for table in tables}, same_ids=True)

    def rewrite(
        self,
        tables: Mapping[Table, DataFrame],
        emptied: Iterable[Table] = (),
        same_ids: bool = False,
    ) -> None:
        """Overwrite `tables` and truncate the `emptied` tables in a single commit."""
        write_tasks = (partial(self.write, table, df) for table, df in tables.items())
        contents = dict(
            zip(
                (table.name for table in tables),
                run_concurrently(self.spark, write_tasks),
            )
        )
        emptied = [*emptied, PATIENT_UPDATES] if PATIENTS in tables else emptied
        contents |= {table.name: Content(table.schema) for table in emptied}
        invalidated_tables = () if same_ids else contents
        self._commit(
            contents,
            {t: n for t, n in self._highest_ids.items() if t not in invalidated_tables},
        )

    def _commit(
        self, contents: Mapping[str, Content], highest_ids: dict, **marks
    ) -> None:
        self.store.commit(replace=contents, marks={**marks, "highest_ids": highest_ids})
        self._highest_ids = dict(highest_ids)


def create_warehouse(spark: SparkSession, path: str, reset: bool = False) -> Warehouse:
    """Open the warehouse at `path`, creating any of its six tables that are missing.

    Plain Parquet tables already in the directory are registered in place. With `reset`, all six
    are recreated and the load history is cleared. A new dimension holds only its unknown member.
    """
    warehouse = Warehouse(spark, path)
    fs = FileSystem(spark, path)
    imported_tables, new_tables = {}, {}
    for table in WAREHOUSE_TABLES:
        if not reset and warehouse.has(table):
            continue
        if not reset and fs.exists(table_path(path, table)):
            imported_tables[table.name] = _get_parquet_content(warehouse.path, table)
        else:
            seed_rows = [table.unknown_member] if isinstance(table, Dimension) else []
            new_tables[table] = literal_table(spark, seed_rows, stored_schema(table))
    if imported_tables:
        warehouse.store.commit(replace=imported_tables)
    if new_tables:
        warehouse.rewrite(new_tables, emptied=LOAD_AUDIT_TABLES if reset else ())
    return warehouse


def clone_warehouse(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    tables: Iterable[Table] = STAR_TABLES,
) -> Warehouse:
    """Create a shallow clone of a warehouse, or of plain Parquet tables, at `target_path`.

    Loads never modify a file, so the clone shares the source's files and copies no data, however
    large they are. `Warehouse.compact` gives it files of its own.
    """
    source = Warehouse(spark, source_path)
    clone = Warehouse(spark, target_path)
    if clone.store.version:
        raise FileExistsError(f"there already is a warehouse at {target_path}")
    contents = {table.name: source.content(table) for table in LOAD_AUDIT_TABLES}
    for table in tables:
        parquet_content = _get_parquet_content(source.path, table)
        contents[table.name] = source.store.tables.get(table.name, parquet_content)
    clone.store.commit(replace=contents, marks=source.store.marks)
    return clone


def stored_schema(table: Table) -> StructType:
    """Return the declared schema plus any derived fact columns and `batch_id` audit column."""
    derived_fields = (
        {"length_of_stay": INTEGER, "key_fixes_date": FLAG} if table is FACTS else {}
    )
    audit_fields = {"batch_id": ID} if table in STAR_TABLES else {}
    return StructType([*table.schema, *struct_of(**derived_fields, **audit_fields)])


def _sort_if_fact_table(table: Table, rows: DataFrame) -> DataFrame:
    return rows.orderBy(*FACT_SORT_COLUMNS, FACTS.id) if table is FACTS else rows


def _get_parquet_content(data_dir: str, table: Table) -> Content:
    return Content(stored_schema(table), (table_path(data_dir, table),))


def _apply_patient_updates(patients_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    # If this were partitioned by id alone, a join with the fact table would reuse that
    # partitioning and could not split the skewed partition of a patient with many admissions.
    join_keys = [PATIENTS.id, PATIENTS.natural_key]
    latest_update = F.max_by(
        F.struct(*PATIENT_FIELDS), F.struct("revision", "batch_id")
    ).alias("update")
    return (
        patients_df.join(
            updates_df.groupBy(*join_keys).agg(latest_update), join_keys, "left"
        )
        .withColumns(
            {name: F.coalesce(f"update.{name}", name) for name in PATIENT_FIELDS}
        )
        .drop("update")
    )
