"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous stage. Labels and benchmark items are read from
the data directory.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm.boilerplate import remove_boilerplate
from wardstar.llm.corpus import read_benchmark, read_training_labels
from wardstar.llm.decontamination import drop_contaminated
from wardstar.llm.packing import SEQUENCE_TOKENS, pack_pieces
from wardstar.llm.quality_classifier import MIN_QUALITY, train_quality_classifier
from wardstar.llm.simhash import drop_near_duplicates
from wardstar.llm.stages import run_stages
from wardstar.llm.token_ids import tokenize_into_chunks
from wardstar.session import start_session
from wardstar.sources.scratch import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled subset and drop low-scoring documents."""
    model = train_quality_classifier(
        docs, read_training_labels(spark, sf_dir, "quality")
    )
    return docs.filter(model.score(F.col("text")) >= MIN_QUALITY)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and drop documents that become blank as a result.

    Each boilerplate line is kept in the first document that contains it. Otherwise, a text mirrored
    by three sources would be removed entirely before near-deduplication could keep one copy.
    """
    wrapped = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    cleaned = remove_boilerplate(wrapped, keep_first=True)
    remaining = cleaned.filter(
        (F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")
    )
    row = F.col("row").withField("text", F.col("text"))
    row = row.withField("n_chars", F.length("text").cast("long"))
    return remaining.select(row.alias("row")).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash similarity, keeping the first in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks of token `ids` and assign each a sequence ID and offset."""
    chunks = tokenize_into_chunks(docs, SEQUENCE_TOKENS)
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids"))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the output of each stage."""
    *_, chunks = run_stages(
        spark, PIPELINE_STAGES, sf_dir, new_scratch_path(spark, "corpus")
    ).values()
    return chunks


def main(argv: Sequence[str] | None = None) -> None:
    """Write each stage's result into a folder. Repeat the command to resume a run that stopped."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="gets a Parquet table for each stage")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or start_session()
    for name, result in run_stages(
        spark, PIPELINE_STAGES, args.data_dir, args.output_dir
    ).items():
        print(f"{name:28}{result.count():16,} rows")


if __name__ == "__main__":
    main()
