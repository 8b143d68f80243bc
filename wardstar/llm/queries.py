"""Queries that run each corpus operator on a data directory's documents with default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm import (
    boilerplate,
    corpus,
    decontamination,
    language_model,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    token_ids,
    toxicity,
)
from wardstar.sources.scratch import materialize

SHARDS = 40

# Storage overhead per document, in addition to its text.
_RECORD_OVERHEAD_BYTES = 16

TEXTS_WITHOUT_BOILERPLATE_SQL = f"""
WITH lines AS (
    SELECT doc_id, source, number, line, trim(line, E' \\t\\r') AS content
    FROM documents, unnest(string_split(text, E'\\n')) WITH ORDINALITY AS split(line, number)
),
boilerplate AS (
    SELECT content, true AS is_boilerplate
    FROM lines
    WHERE content != ''
    GROUP BY content
    HAVING count(DISTINCT source) >= {boilerplate.MIN_SITES}
),
cleaned AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, E'\\n' ORDER BY number) FILTER (is_boilerplate IS NULL), '')
            AS text,
        count(is_boilerplate) AS lines_removed
    FROM lines LEFT JOIN boilerplate USING (content)
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(lines_removed, 0) AS lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by three or more sources and count the lines removed per document."""
    cleaned = boilerplate.remove_boilerplate(corpus.read_documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "lines_removed")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 40 shards balanced by bytes, with identical texts in the same shard."""
    manifest = corpus.read_documents(spark, data_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + _RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    manifest = materialize(manifest, "manifest")
    return sharding.assign_shards(
        manifest, F.col("text_hash"), F.col("size"), SHARDS
    ).select(
        "doc_id",
        F.col("size").cast("long"),
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4096-token sequences and return their positions and checksums."""
    docs = corpus.read_documents(spark, data_dir)
    chunks = token_ids.tokenize_into_chunks(docs, packing.SEQUENCE_TOKENS)
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each benchmark item to documents containing at least 80% of its five-word shingles."""
    docs = corpus.read_documents(spark, data_dir)
    return decontamination.find_leaks(docs, corpus.read_benchmark(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its toxic passages as `start:end` spans."""
    docs = corpus.read_documents(spark, data_dir)
    labels = corpus.read_training_labels(spark, data_dir, "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels))
    passages = _format_spans(F.col("passages"), "start", "end").alias("passages")
    return scored.select(*_prediction_columns(toxicity.TOXICITY_THRESHOLD), passages)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and predict the probability that each document is good."""
    docs = corpus.read_documents(spark, data_dir)
    labels = corpus.read_training_labels(spark, data_dir, "quality")
    model = quality_classifier.train_quality_classifier(docs, labels)
    scored = docs.withColumn("score", model.score(F.col("text")))
    return scored.select(*_prediction_columns(quality_classifier.MIN_QUALITY))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the lowest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(corpus.read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document passes the heuristic rules and resembles those labelled good."""
    docs = corpus.read_documents(spark, data_dir)
    positive_labels = corpus.read_training_labels(spark, data_dir, "quality").filter(
        "label = 1"
    )
    trusted_docs = corpus.filter_documents_by_id(docs, positive_labels)
    model = quality_rules.fit_likelihood_ratio(docs, trusted_docs)
    return quality_rules.apply_quality_rules(docs.select("doc_id", "text"), model).drop(
        "text"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a model trained on 90% of the documents."""
    docs = corpus.read_documents(spark, data_dir)
    held_out = corpus.is_held_out(one_in=10)
    model = language_model.train_language_model(docs.filter(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the unobfuscated ones."""
    detections = personal_data.find_personal_data(
        corpus.read_documents(spark, data_dir)
    )
    unobfuscated = F.filter("spans", lambda span: ~span.disguised)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(unobfuscated, lambda span: span.kind == kind)).cast(
            "long"
        )

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in personal_data.PII_KINDS),
        F.sha2(_format_spans(unobfuscated, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [
        F.col("doc_id"),
        corpus.is_held_out().alias("held_out"),
        F.col("score"),
        predicted,
    ]


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's fields with colons."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(formatted, ",")
