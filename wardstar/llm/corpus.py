"""Corpus table readers, document keys and labelled training examples."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.operators.joins import broadcast_if_small
from wardstar.sources.filesystem import FileSystem
from wardstar.sources.scratch import materialize

# Default limit on the number of labelled documents used for training.
MAX_EXAMPLES = 200_000

# A Parquet file below this size is usually one row group, which only one task can read.
_ROW_GROUP_BYTES = 64 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning a small single-file corpus to use all cores."""
    path = f"{data_dir}/documents.parquet"
    docs = spark.read.parquet(path)
    entry = FileSystem(spark, path).entry(path)
    if not entry.is_folder and entry.size < _ROW_GROUP_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (`item_id`, `text`) that must be excluded from training."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read `doc_id` and `label_col`, aliased as `label`, excluding the holdout set."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def is_held_out(one_in: int = 5) -> Column:
    """Check whether a document is held out for evaluation. False when `doc_id` is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % one_in).eqNullSafe(0)


def document_key() -> Column:
    """Return a non-null key that distinguishes documents even when ids are null or duplicated."""
    # A nullable hash keeps the same type once materialized, which avoids an extra shuffle in joins.
    return F.struct(
        "doc_id", F.when(F.isnotnull("text"), F.xxhash64("text")).alias("text_hash")
    )


def filter_documents_by_id(docs: DataFrame, selected_docs: DataFrame) -> DataFrame:
    """Semi-join `docs` to `selected_docs` on `doc_id`, so duplicate ids don't multiply rows."""
    ids = selected_docs.select("doc_id")
    return docs.join(broadcast_if_small(ids, ids.count()), "doc_id", "left_semi")


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `text` and `label` for the documents labelled 0 or 1 in `labels`.

    At most `max_examples` labels are sampled, by the hash of their `doc_id`. The sample is
    broadcast, so the corpus is scanned but not shuffled.
    """
    valid = labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    # Prefilter so the sort and limit don't collect `max_examples` rows from every partition.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(valid.count(), 1)))
    sampled = (
        valid.filter(bucket < 2 * max_examples)
        .orderBy(bucket, "doc_id", "label")
        .limit(max_examples)
    )
    sampled = sampled.select("doc_id", F.col("label").cast("int"))
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .drop("doc_id")
    )


def prepare_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, num_partitions: int
) -> DataFrame:
    """Deduplicate the output of `sample_labelled_texts` and materialize it for repeated reads.

    The text hash determines each row's partition (`part`) and its position within it, so the order
    is pseudorandom but reproducible.
    """
    examples = sample_labelled_texts(docs, labels, max_examples).fillna({"text": ""})
    examples = examples.withColumn("lot", F.xxhash64("text"))
    examples = examples.withColumn(
        "part", F.pmod("lot", F.lit(num_partitions)).cast("int")
    )
    dedup_key = F.struct("lot", "label")
    previous_key = F.lag(dedup_key).over(
        Window.partitionBy("part").orderBy("lot", "label")
    )
    partitioned = examples.repartitionById(num_partitions, "part")
    flagged = partitioned.withColumn("copy", dedup_key.eqNullSafe(previous_key))
    return materialize(
        flagged.filter("NOT copy").select("part", "label", "text"), "examples"
    )
