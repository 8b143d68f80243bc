"""Near-duplicate detection using the Hamming distance between SimHash fingerprints."""

from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.tuning import array_literal
from wardstar.llm.batches import map_each_text
from wardstar.llm.corpus import document_key
from wardstar.operators.components import with_component
from wardstar.operators.joins import with_group_totals
from wardstar.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BITS = 64
_SEED = 42


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a long, setting each bit that is set in over half the shingle hashes.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than one
    shingle is treated as a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_simhash(content: bytes) -> int:
        words = content.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
        bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(
            -1, _BITS
        )
        majority = 2 * bits.sum(axis=0, dtype=np.uint32) > len(bits)
        return np.packbits(majority).view(np.int64).item()

    return map_each_text(text, compute_simhash, "long")


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    lowest `doc_id` in the connected component. It is null only if every id in the component is
    null. Texts with no words form one cluster, and duplicate rows are preserved.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    clusters = materialize(
        _cluster_fingerprints(fingerprints, max_distance).select(
            "fingerprint", "first"
        ),
        "classes",
    )
    return fingerprints.join(clusters, "fingerprint").select(
        "document.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the lowest `doc_id`, nulls last."""
    clusters = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    canonical_keys = clusters.filter("document = first").select("document")
    keyed = docs.select(document_key().alias("document"), F.struct("*").alias("row"))
    deduplicated = keyed.dropDuplicates(["document"])
    return deduplicated.join(canonical_keys, "document", "left_semi").select("row.*")


def find_edges_within_distance(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`a`, `b`) that connect any two distinct fingerprints within `max_distance`.

    This is a meet-in-the-middle search: each `fingerprint` emits all its variants within half the
    distance, so any matching pair shares a variant. Fingerprints that share a variant are linked to
    the one nearest that variant, which gives the same components as pairwise links with far fewer
    edges. The rows per variant are bounded by the variants per fingerprint (65 for a distance of
    2), so no variant becomes a hot key.
    """
    flips = range((max_distance + 1) // 2 + 1)
    masks = [
        sum(1 << bit for bit in bits)
        for n in flips
        for bits in combinations(range(_BITS), n)
    ]
    masks = array_literal(
        np.array(masks, np.uint64).view(np.int64).tolist(), "array<long>"
    )
    variants = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    variants = variants.select(F.expr("fingerprint ^ mask").alias("variant"), "mask")

    window = Window.partitionBy("variant").orderBy(F.bit_count("mask"), "mask")
    pairs = variants.withColumn("nearest", F.first("mask").over(window)).filter(
        "mask != nearest"
    )
    endpoints = F.expr("variant ^ mask"), F.expr("variant ^ nearest")
    edges = pairs.select(
        F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
    ).distinct()
    return edges.filter(F.expr("bit_count(a ^ b)") <= max_distance)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprints = docs.select(
        document_key().alias("document"),
        fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
    )
    return materialize(fingerprints, "fingerprints")


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint`, its lowest `document`, and its cluster's as `first`.

    Exact duplicates are aggregated before any shuffle, so a group of any size reduces to a single
    fingerprint.
    """
    min_doc = F.min(F.struct(F.col("document.doc_id").isNull(), "document"))["document"]
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(min_doc.alias("document")), "distinct"
    )
    edges = find_edges_within_distance(nodes, max_distance)
    components = materialize(with_component(nodes, "fingerprint", edges), "connected")
    return with_group_totals(components, ["component"], min_doc.alias("first"))
