"""Rule-based quality filtering using text statistics and similarity to a trusted corpus.

The similarity score is the log importance weight from Xie et al., "Data selection for language
models via importance resampling", 2023, normalised by text length and compared with a fixed
threshold.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.batches import map_each_text, map_texts, chunk_slices, utf8_bytes
from wardstar.llm.hashing import ngram_buckets

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# In nats per n-gram. Text similar to the trusted corpus scores near zero, and junk far lower.
MIN_LOG_RATIO = -0.2

BUCKET_BITS = 13

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_SPACES_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


class TextCounts(NamedTuple):
    """Text statistics for the heuristic rules. Words are split on ASCII whitespace."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    """Number of non-blank lines that duplicate an earlier line."""
    n_repeat_words: int
    """Number of words covered by a trigram that occurs more than once in the text."""


@dataclass(frozen=True, eq=False)
class LikelihoodRatio:
    """Log-likelihood ratio of the trusted corpus to the raw corpus for each hash bucket."""

    log_ratios: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the mean log ratio over the text's unigrams and bigrams, or 0 if it has none."""
        bits = len(self.log_ratios).bit_length() - 1

        def score_texts(texts: list[bytes]) -> np.ndarray:
            row_ids, buckets = ngram_buckets(texts, bits)
            totals = np.bincount(row_ids, self.log_ratios[buckets], len(texts))
            return totals / np.maximum(np.bincount(row_ids, minlength=len(texts)), 1)

        return map_texts(text, score_texts, "double")


def fit_likelihood_ratio(
    raw_docs: DataFrame, trusted_docs: DataFrame, bits: int = BUCKET_BITS
) -> LikelihoodRatio:
    """Fit the model by hashing the `text` n-grams of both DataFrames into `2 ** bits` buckets.

    The trusted multinomial is smoothed towards the raw one, so with no trusted text every ratio
    is 1 and the model rejects nothing.
    """
    raw_counts = _bucket_counts(raw_docs, bits) + 1
    raw_probs = raw_counts / raw_counts.sum()
    trusted_counts = _bucket_counts(trusted_docs, bits) + len(raw_probs) * raw_probs
    return LikelihoodRatio(np.log(trusted_counts / trusted_counts.sum() / raw_probs))


def apply_quality_rules(
    docs: DataFrame, model: LikelihoodRatio, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add the `TextCounts` columns, `base_failed`, `kept` and `log_ratio` without a shuffle.

    `base_failed` flags texts that are too short (including null or empty) or too repetitive.
    `kept` is true for the remaining texts whose `log_ratio` is at least `min_log_ratio`. There is
    no random sampling, so identical texts get identical results.
    """
    schema = ", ".join(f"{name} long" for name in TextCounts._fields)
    counts = map_each_text(F.col("text"), count_text, schema)
    log_ratio = model.score(F.col("text"))
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    base_failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
    return docs.withColumns(
        {
            **{name: counts[name] for name in TextCounts._fields},
            "base_failed": base_failed,
            "kept": ~base_failed & (log_ratio >= min_log_ratio),
            "log_ratio": log_ratio,
        }
    )


def count_text(text: bytes) -> TextCounts:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return TextCounts(
        n_words=len(words),
        word_chars=len(text.translate(None, _SPACES_AND_CONTINUATION_BYTES)),
        n_symbols=len(text) - len(text.translate(None, _SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(_REPEAT_WINDOW))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(ngram_counts.get, ngrams), int) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(_REPEAT_WINDOW))))


def _bucket_counts(docs: DataFrame, bits: int) -> np.ndarray:
    """Count n-grams per hash bucket in each partition, then sum the partial counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                _, buckets = ngram_buckets(batch["text"][chunk].to_pylist(), bits)
                counts += np.bincount(buckets, minlength=len(counts))
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    texts = docs.select(utf8_bytes(F.col("text")).alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "bucket long, count long")
    totals = np.zeros(1 << bits)
    for bucket, count in partial_counts.groupBy("bucket").sum("count").collect():
        totals[bucket] = count
    return totals
