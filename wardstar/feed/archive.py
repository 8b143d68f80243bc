"""Archive CSV uploads in the raw table used by the feed jobs and the lenient load."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.operators.numbering import highest_id, number_rows
from wardstar.schemas import FLAG, ID, TIMESTAMP, RAW, TEXT, struct_of
from wardstar.sources.csv_files import (
    Upload,
    describe_uploads,
    number_in_name,
    order_of_arrival,
    read_uploads,
)
from wardstar.sources.csv_text import UNREADABLE, gravest_refusal, lines_to_load
from wardstar.sources.filesystem import FileSystem
from wardstar.sources.scratch import materialize, new_scratch_path, scratch_scope
from wardstar.sources.store import TableStore
from wardstar.sources.tables import literal_table

ARCHIVED = "archived"

_UPLOAD_LISTING_SCHEMA = struct_of(
    batch_id=ID, upload_name=TEXT, received_at=TIMESTAMP, is_repeated=FLAG
)


def archive_uploads(spark: SparkSession, upload_path: str, data_dir: str) -> DataFrame:
    """Append uploaded lines to the raw table in `data_dir`, leaving cell values unchanged.

    Line IDs follow source file order. Returns each upload's `status`: `archived`,
    `repeated_batch` if its batch ID already exists, or the reason it cannot be read.
    """
    store = TableStore(spark, data_dir)
    entries = sorted(
        FileSystem(spark, upload_path).matching(upload_path), key=order_of_arrival
    )
    max_ids = store.marks.get("highest_archived", {"batch_id": 0, RAW.id: 0})
    existing_ids = set(map(int, store.content(RAW.name, RAW.schema).slices))
    uploads = describe_uploads(spark, entries, after=max_ids["batch_id"])
    uploads = _assign_batch_ids(uploads, existing_ids)
    upload_rows = [
        (u.batch_id, u.name, u.received_at, number_in_name(u.path) in existing_ids)
        for u in uploads
    ]
    outcomes_path = new_scratch_path(spark, "outcomes")

    with scratch_scope(spark):
        lines = materialize(
            lines_to_load(read_uploads(spark, uploads), ["batch_id"]), "lines"
        )
        read_status = F.coalesce(
            gravest_refusal(), F.when(F.bool_or("is_line"), ARCHIVED), F.lit("empty")
        )
        status = F.when(F.col("is_repeated"), "repeated_batch").otherwise(
            F.col("verdict")
        )
        (
            literal_table(spark, upload_rows, _UPLOAD_LISTING_SCHEMA)
            .join(
                lines.groupBy("batch_id").agg(read_status.alias("verdict")),
                "batch_id",
                "left",
            )
            .withColumn("status", F.coalesce(status, F.lit(UNREADABLE)))
            .drop("is_repeated", "verdict")
            .write.parquet(outcomes_path)
        )
        outcomes = spark.read.parquet(outcomes_path)

        lines = lines.filter("is_line").join(
            outcomes.filter(F.col("status") == ARCHIVED), "batch_id"
        )
        lines = number_rows(
            lines, ["file_id", "record_no"], RAW.id, after=max_ids[RAW.id]
        )
        new_content = store.write(
            RAW.name, lines.select(*RAW.columns), slice_by=F.col("batch_id")
        )
    max_ids = {
        name: max(max_id, highest_id(store.scan(new_content), name))
        for name, max_id in max_ids.items()
    }
    store.commit(append={RAW.name: new_content}, marks={"highest_archived": max_ids})
    return outcomes


def _assign_batch_ids(
    uploads: Sequence[Upload], existing_ids: set[int]
) -> list[Upload]:
    """Use the batch ID in each upload's name if available, even when it arrives out of order."""
    used_ids = existing_ids | {upload.batch_id for upload in uploads}
    assigned_uploads = []
    for upload in uploads:
        filename_id = number_in_name(upload.path)
        is_available = filename_id is not None and filename_id not in used_ids
        assigned_uploads.append(
            replace(upload, batch_id=filename_id) if is_available else upload
        )
        used_ids.add(assigned_uploads[-1].batch_id)
    return assigned_uploads
