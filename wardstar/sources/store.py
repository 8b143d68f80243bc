"""A Parquet table store with atomic multi-table commits.

Each write goes to a new folder, which becomes visible to readers only once a small, versioned
commit manifest lists it. Files are never overwritten or deleted, so a job that fails at any
point leaves the latest commit intact, and running queries keep a consistent snapshot.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardstar.sources.filesystem import FileSystem

_SLICE = "slice"


class ConcurrentCommitError(RuntimeError):
    """Another writer has committed since this store was opened. Reopen the store and retry."""


@dataclass(frozen=True)
class Content:
    """The schema and Parquet folders for all or part of a table."""

    schema: StructType
    folders: tuple[str, ...] = ()

    def __add__(self, other: "Content") -> "Content":
        return Content(self.schema, self.folders + other.folders)

    def __sub__(self, other: "Content") -> "Content":
        excluded_folders = set(other.folders)
        return Content(
            self.schema, tuple(f for f in self.folders if f not in excluded_folders)
        )

    @property
    def slices(self) -> list[str]:
        """The `slice_by` partition value of each folder."""
        return [_parse_slice(folder) for folder in self.folders]

    def folder_of_row(self) -> Column:
        """Return a column with each scanned row's source folder. Folder names must be unique."""
        path = F.col("_metadata.file_path")
        matches = (
            F.when(path.contains(f"/{f.rpartition('/')[2]}/"), f) for f in self.folders
        )
        return F.coalesce(*matches, F.lit(None).cast("string"))

    def only(self, partition_values: Iterable) -> "Content":
        """Select the folders for the given `slice_by` partition values."""
        selected = {str(value) for value in partition_values}
        return Content(
            self.schema, tuple(f for f in self.folders if _parse_slice(f) in selected)
        )


class TableStore:
    """A snapshot of the tables under `path`, taken on open and advanced by its own commits.

    `marks` are small metadata values committed with the tables, such as streaming progress.
    `options` are passed to the Parquet writer.
    """

    def __init__(self, spark: SparkSession, path: str, options: Mapping | None = None):
        self.spark = spark
        self._options = options or {}
        self._files = FileSystem(spark, path)
        self.path = self._files.absolute(path)
        self.version = 0
        self.tables: dict[str, Content] = {}
        self.marks: dict = {}
        if version := self._last_version():
            self._open(version)

    def read(self, table: str) -> DataFrame:
        if table not in self.tables:
            raise LookupError(f"no table {table} has been committed in {self.path}")
        return self.scan(self.tables[table])

    def scan(self, content: Content) -> DataFrame:
        """Read the folders in `content`, whether or not they are committed."""
        if not content.folders:
            return self.spark.sql("SELECT 1 LIMIT 0").to(content.schema.toNullable())
        return self.spark.read.schema(content.schema).parquet(*content.folders)

    def content(self, table: str, schema: StructType) -> Content:
        """Return a table's current content, which is empty if it has never been committed."""
        return self.tables.get(table, Content(schema))

    def write(
        self, table: str, df: DataFrame, slice_by: Column | None = None
    ) -> Content:
        """Write `df` to a new folder without committing it.

        If given, `slice_by` is a numeric or date column to partition by. Each partition can later
        be read, committed or replaced independently.
        """
        folder = f"{self.path}/{table}/{self.version + 1:08d}-{uuid.uuid4().hex}"
        if slice_by is None:
            df.write.options(**self._options).parquet(folder)
            return Content(df.schema, (folder,))
        writer = df.withColumn(_SLICE, slice_by).write.options(**self._options)
        writer.partitionBy(_SLICE).parquet(folder)
        return Content(
            df.schema,
            tuple(f"{folder}/{name}" for name in self._files.names_in(folder)),
        )

    def commit(
        self,
        append: Mapping[str, Content] | None = None,
        replace: Mapping[str, Content] | None = None,
        marks: Mapping | None = None,
    ) -> None:
        """Atomically commit written data to all the given tables, making it visible to readers."""
        tables = self.tables | dict(replace or {})
        for name, new_content in (append or {}).items():
            tables[name] = tables.get(name, Content(new_content.schema)) + new_content
        marks = self.marks | dict(marks or {})
        manifest = {
            "marks": marks,
            "tables": {
                name: {
                    "schema": content.schema.jsonValue(),
                    "folders": [
                        f.replace(f"{self.path}/", "./", 1) for f in content.folders
                    ],
                }
                for name, content in tables.items()
            },
        }
        try:
            self._files.create_text(
                self._commit_path(self.version + 1), json.dumps(manifest)
            )
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"{self.path} is past version {self.version}"
            ) from exc
        self.version, self.tables, self.marks = self.version + 1, tables, marks

    def publish(
        self, table: str, df: DataFrame, slice_by: Column | None = None
    ) -> DataFrame:
        """Replace a table with `df` in a single commit and read it back."""
        self.commit(replace={table: self.write(table, df, slice_by)})
        return self.read(table)

    def bytes_in(self, folder: str) -> int:
        return self._files.total_bytes(folder)

    def unused_folders(self) -> list[str]:
        """List the superseded or uncommitted folders that the current commit doesn't reference."""
        referenced = {
            f.partition(f"/{_SLICE}=")[0]
            for c in self.tables.values()
            for f in c.folders
        }
        all_folders = (
            f"{self.path}/{table}/{name}"
            for table in self.tables
            for name in self._files.names_in(f"{self.path}/{table}")
        )
        return [folder for folder in all_folders if folder not in referenced]

    def _last_version(self) -> int:
        """Find the latest commit version by exponential search.

        Versions are contiguous, so there is no need to list every commit.
        """

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _open(self, version: int) -> None:
        manifest = json.loads(self._files.read_text(self._commit_path(version)))
        self.version, self.marks = version, manifest["marks"]
        for name, table in manifest["tables"].items():
            folders = (
                self.path + f[1:] if f.startswith("./") else f for f in table["folders"]
            )
            self.tables[name] = Content(
                StructType.fromJson(table["schema"]), tuple(folders)
            )

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"


def _parse_slice(folder: str) -> str:
    return folder.rpartition(f"/{_SLICE}=")[2]
