"""Detect benchmark contamination in training documents.

Benchmark items are short and documents may be long, so Jaccard similarity is uninformative.
Matching uses containment: the fraction of an item's distinct shingles found in the document.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wardstar.llm.corpus import document_key
from wardstar.operators.joins import (
    broadcast_if_small,
    prefilter_by_keys,
    with_group_totals,
)
from wardstar.sources.scratch import materialize_with_count

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

# Extra hashes per signature, so that one or two chance phrase matches don't produce a candidate.
_EXTRA_SIGNATURE_HASHES = 2


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Find every pair of a document and a benchmark item (`item_id`, `text`) that it contains.

    Returns `doc_id`, `item_id`, the exact `containment`, and the `estimated_containment` from the
    item's MinHash signature. Text is tokenised into lowercase alphanumeric words, ignoring
    punctuation and line breaks. An item shorter than one shingle must match in full. Texts that
    are null or have no words never match, and duplicate rows on either side are reported once.

    Items are partitioned by size, in powers of two, and each partition uses the signature length
    required by its largest item. A document's sketch keeps only the hashes needed for partitions
    whose items it is long enough to contain. Candidate pairs with enough sketch overlap are then
    verified on the exact shingles. No pair that reaches `min_containment` is missed.
    """
    leaks = _match_documents_to_items(docs, items, min_containment, shingle_words)
    return leaks.select(
        "document.doc_id", "item.item_id", "containment", "estimated_containment"
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop the documents that `find_leaks` matches to an item, leaving other rows unchanged."""
    leaks = _match_documents_to_items(docs, items, min_containment, shingle_words)
    contaminated = materialize_with_count(
        leaks.select("document").distinct(), "contaminated"
    )
    keyed_docs = docs.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    return keyed_docs.join(
        broadcast_if_small(*contaminated), "document", "left_anti"
    ).select("row.*")


def _match_documents_to_items(
    docs: DataFrame, items: DataFrame, min_containment: float, width: int
) -> DataFrame:
    if not 0 < min_containment <= 1:
        raise ValueError("the least containment must be above 0 and at most 1")
    texts = docs.select(document_key().alias("document"), "text")
    shingles, shingle_count = materialize_with_count(
        _item_shingles(items, width), "item-shingles"
    )
    signatures, hash_count = materialize_with_count(
        _build_signatures(shingles, min_containment), "signatures"
    )
    partitions = _describe_partitions(signatures)
    widths = sorted(
        {item_width for partition in partitions for item_width in partition.widths}
        or {width}
    )

    sketches = _build_sketches(texts, partitions, widths)
    candidates = _find_candidate_pairs(
        sketches, broadcast_if_small(signatures, hash_count)
    )
    candidates, candidate_count = materialize_with_count(candidates, "candidates")

    candidate_docs = broadcast_if_small(candidates.select("document"), candidate_count)
    doc_shingles = _document_shingles(
        texts.join(candidate_docs, "document", "left_semi"), widths, _concat_words
    )
    doc_shingles = prefilter_by_keys(
        doc_shingles, F.col("shingle"), shingles.select("shingle"), shingle_count
    )
    return _verify_candidates(
        candidates, shingles, doc_shingles.select("document", "shingle").distinct()
    )


def _item_shingles(items: DataFrame, width: int) -> DataFrame:
    """Return each `item`'s distinct shingles, with their `hash` and `width` in words."""
    item_key = F.struct("item_id", F.xxhash64("text").alias("text_hash"))
    windows, words = _sliding_word_windows(
        items.select(item_key.alias("item"), "text"), width
    )
    valid_windows = windows.filter(
        F.col("position") <= F.greatest(F.col("n_words") - width, F.lit(0))
    )
    return valid_windows.select(
        "item",
        _concat_words(*words).alias("shingle"),
        F.xxhash64(*words).alias("hash"),
        F.least("n_words", F.lit(width)).alias("width"),
    ).distinct()


def _build_signatures(shingles: DataFrame, min_containment: float) -> DataFrame:
    """Build each item's bottom-k MinHash signature, with one row per hash.

    A matching document may be missing up to `size - needed` of an item's shingles. The signature is
    longer than that, so at least one hash is guaranteed to match. Shingles shared by several items,
    such as a prompt template, are ranked last: they would pair every document containing the
    phrase with all of those items.
    """
    shingle_counts = with_group_totals(
        shingles, ["hash"], F.count("*").alias("items_sharing")
    )
    item_window = Window.partitionBy("item")
    ranked = shingle_counts.select(
        "item",
        "hash",
        "width",
        F.count("*").over(item_window).alias("size"),
        F.row_number().over(item_window.orderBy("items_sharing", "hash")).alias("rank"),
    )
    partition = F.ceil(F.log2("size"))
    length = (
        F.floor((1 - min_containment) * F.pow(2, partition))
        + 1
        + _EXTRA_SIGNATURE_HASHES
    )
    with_lengths = ranked.withColumns(
        {
            "partition": partition,
            "needed": F.ceil(F.round(min_containment * F.col("size"), 9)),
            "signature_length": F.least(length, "size"),
        }
    )
    return with_lengths.filter(F.col("rank") <= F.col("signature_length")).drop("rank")


def _describe_partitions(signatures: DataFrame) -> list[Row]:
    """Collect the document sketch requirements for each power-of-two partition of item sizes."""
    partition_stats = signatures.groupBy("partition").agg(
        F.min("needed").alias("fewest_words"),
        F.max("hash").alias("highest_hash"),
        F.collect_set("width").alias("widths"),
    )
    return partition_stats.collect()


def _build_sketches(
    texts: DataFrame, partitions: Sequence[Row], widths: Sequence[int]
) -> DataFrame:
    """Keep each document's shingle hashes up to the maximum of any partition it could match."""
    hashes = _document_shingles(texts, widths, F.xxhash64).withColumnRenamed(
        "shingle", "hash"
    )
    in_sketch = F.lit(False)
    for partition in partitions:
        has_min_words = F.col("n_words") >= partition.fewest_words
        in_sketch |= F.when(
            has_min_words, F.col("hash") <= partition.highest_hash
        ).otherwise(False)
    return hashes.filter(in_sketch).select("document", "hash")


def _find_candidate_pairs(sketches: DataFrame, signatures: DataFrame) -> DataFrame:
    """Find the document-item pairs missing at most `size - needed` of the signature's hashes."""
    pairs = sketches.join(signatures, "hash")
    pairs = pairs.groupBy("document", "item", "size", "needed", "signature_length")
    hit_counts = pairs.agg(F.count_distinct("hash").alias("hits"))
    candidates = hit_counts.filter("signature_length - hits <= size - needed")
    estimate = (F.col("hits") / F.col("signature_length")).alias(
        "estimated_containment"
    )
    return candidates.select("document", "item", "size", "needed", estimate)


def _verify_candidates(
    candidates: DataFrame, item_shingles: DataFrame, doc_shingles: DataFrame
) -> DataFrame:
    candidate_shingles = candidates.join(
        item_shingles.select("item", "shingle"), "item"
    )
    matched = candidate_shingles.join(
        doc_shingles, ["document", "shingle"], "left_semi"
    )
    overlaps = matched.groupBy(*candidates.columns).agg(F.count("*").alias("shared"))
    return overlaps.filter("shared >= needed").withColumn(
        "containment", F.expr("shared / size")
    )


def _document_shingles(
    texts: DataFrame, widths: Sequence[int], encode: Callable[..., Column]
) -> DataFrame:
    """Generate every `shingle` of each width by applying `encode` to its words."""
    windows, words = _sliding_word_windows(texts, max(widths))
    shingles = F.array(*(encode(*words[:width]) for width in widths))
    return windows.select("document", "n_words", F.explode(shingles).alias("shingle"))


def _sliding_word_windows(
    texts: DataFrame, width: int
) -> tuple[DataFrame, list[Column]]:
    """Return a row per word `position` and the `width` word columns starting there, null-padded."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    tokenised = (
        texts.withColumn("words", words)
        .drop("text")
        .withColumn("n_words", F.size("words"))
    )
    shifted = [
        F.slice("words", offset + 1, "n_words").alias(f"w{offset}")
        for offset in range(width)
    ]
    windows = tokenised.select(
        "*", F.posexplode(F.arrays_zip(*shifted)).alias("position", "window")
    )
    return windows.drop("words"), [
        F.col(f"window.w{offset}") for offset in range(width)
    ]


def _concat_words(*words: Column) -> Column:
    return F.concat_ws(" ", *words)
