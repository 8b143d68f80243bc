"""Toxic passage detection and text scoring, based on how unlikely the passages are in clean text.

Each word is scored by its log-odds of appearing in toxic text, or by its stem's if those are
higher, which covers inflections unseen in training. A passage is a maximal-scoring segment (Ruzzo
and Tompa, "A linear time algorithm for finding all maximal scoring subsequences", 1999).

The top scores in clean text follow an extreme value distribution, which gives the significance of
a passage for a text of that length (Karlin and Altschul, "Applications and statistics for multiple
high-scoring segments in molecular sequences", 1993). A short toxic passage in a long text is
therefore neither averaged out nor mistaken for noise.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import log
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.batches import map_texts, chunk_slices, utf8_bytes
from wardstar.llm.corpus import MAX_EXAMPLES, prepare_training_examples
from wardstar.llm.hashing import Tokens, tokenize
from wardstar.sources.scratch import materialize, scratch_scope

# Texts scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.5

# Significance cutoff for a passage's E-value: its expected count in clean text of the same length.
MAX_E_VALUE = 0.05

MAX_LEXICON_ENTRIES = 500_000

# Stem lengths in bytes. A word's forms are the full word and its stems of these lengths.
_STEM_BYTES = (5, 7)

# A form is informative if its log-odds and its G-statistic against neutrality meet these minimums.
_MIN_LOG_ODDS = 2.0
_MIN_G_STATISTIC = 16.0

# Dirichlet pseudocount added to every form, split between the classes in proportion to their size.
_PRIOR_COUNT = 1.0

# The extreme value distribution is fitted to the clean passage scores above this quantile.
_TAIL_QUANTILE = 0.75

# Prior intercept and slope for mapping evidence to log-odds.
_DEFAULT_CALIBRATION = (-3.0, 2.0)

_EXAMPLE_FILES = 16
_SCAN_SCHEMA = (
    "n_words long, passages array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True, eq=False)
class Lexicon:
    """Hashed word `forms` and their clean and toxic counts (`sightings`).

    `shares` holds each class's fraction of the total count. Words without an informative form are
    assigned the negative log-odds `neutral`.
    """

    forms: np.ndarray
    sightings: np.ndarray
    shares: np.ndarray
    neutral: float

    def scan(self, text: Column, training_label: int | None = None) -> Column:
        """Return a text's `n_words` and `passages` (`start` and `end` in code points, `score`).

        For a training example, pass its `training_label` (0 for clean, 1 for toxic) to exclude its
        own counts (leave-one-out).
        """
        form_index = pd.Index(self.forms)

        def scan_texts(texts: list[bytes]) -> list[tuple]:
            tokens = _tokenize_lowercase(texts)
            forms = _hash_word_forms(tokens)
            entry_idx = form_index.get_indexer(forms.ravel()).reshape(forms.shape)
            word_idx = np.nonzero(entry_idx >= 0)[1]
            entry_idx = entry_idx[entry_idx >= 0]
            form_counts = self.sightings[entry_idx]
            if training_label is not None:
                group_ids, _ = pd.factorize(tokens.owners()[word_idx] << 32 | entry_idx)
                doc_counts = np.bincount(
                    group_ids[_is_first_occurrence(forms[0, word_idx], group_ids)]
                )
                form_counts[:, training_label] -= doc_counts[group_ids]
            log_odds, strength = _score_forms(form_counts, self.shares)
            scores = np.full(forms.shape[1], self.neutral)
            np.maximum.at(scores, word_idx[strength > 0], log_odds[strength > 0])
            return _scan_passages(tokens, scores)

        return map_texts(text, scan_texts, _SCAN_SCHEMA)


class ExtremeValueDistribution(NamedTuple):
    """Null distribution of passage scores in clean text.

    The expected number of passages scoring at least x is `n_words * exp(log_rate - decay * x)`.
    """

    decay: float
    log_rate: float

    def surprise(self, score: Column, n_words: Column) -> Column:
        """Return the negative log E-value of a passage score."""
        return self.decay * score - self.log_rate - F.log(n_words)

    def evidence(self, scan: Column) -> Column:
        """Return a non-negative evidence score for a scanned text.

        Uses the total surprise of the significant passages, or the top passage if there are none.
        """
        surprises = F.transform(
            scan["passages"], lambda p: self.surprise(p.score, scan["n_words"])
        )
        threshold = F.lit(-log(MAX_E_VALUE))
        significant = F.filter(surprises, lambda surprise: surprise >= threshold)
        total_surprise = F.aggregate(significant, F.lit(0.0), lambda acc, x: acc + x)
        max_surprise = F.least(
            F.coalesce(F.array_max(surprises), F.lit(-np.inf)), threshold
        )
        # Gumbel p-value: the probability that a clean text's top passage scores at least as high.
        p_value = -F.expm1(-F.exp(-max_surprise))
        return F.log1p(F.greatest(total_surprise, -F.log(p_value)))


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_LEXICON_ENTRIES,
) -> ToxicityModel:
    """Train on at most `max_examples` documents that `labels` marks as toxic (1) or clean (0).

    `labels` has `doc_id` and `label` columns. Rows with nulls are ignored and texts are
    deduplicated. The model keeps the `max_entries` most informative words and stems, and is
    calibrated on the same examples using leave-one-out counts. It finds no passages unless the
    examples include both classes.
    """
    with scratch_scope(docs.sparkSession):
        examples = prepare_training_examples(docs, labels, max_examples, _EXAMPLE_FILES)
        lexicon = _build_lexicon(_count_forms(examples), max_entries)
        clean, toxic = (
            examples.where(f"label = {label}").select(
                "label", lexicon.scan(F.col("text"), label)
            )
            for label in (0, 1)
        )
        scans = materialize(clean.union(toxic).toDF("label", "scan"), "scans")
        distribution = _fit_extreme_value_distribution(
            scans.where("label = 0").select("scan.*")
        )
        bins = scans.groupBy(F.round(distribution.evidence(F.col("scan")), 2))
        calibration = _fit_calibration_curve(
            sorted(bins.agg(F.sum("label"), F.count("*")).collect())
        )
    return ToxicityModel(lexicon, distribution, *calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the toxicity probability (`score`) and significant `passages`, without a shuffle.

    Each passage has `start` and `end` offsets in code points, a `score`, and an E-value
    (`expected`) for clean text of the same length. Null or empty texts have no passages and get the
    lowest score.
    """
    scanned = docs.withColumn("passages", model.lexicon.scan(F.col("text")))
    scan = F.col("passages")

    def with_e_value(passage: Column) -> Column:
        surprise = model.law.surprise(passage.score, scan["n_words"])
        return passage.withField("expected", F.exp(-surprise))

    passages = F.transform(scan["passages"], with_e_value)
    margin = model.intercept + model.slope * model.law.evidence(scan)
    significant = F.filter(passages, lambda passage: passage.expected <= MAX_E_VALUE)
    return scanned.withColumn("score", 1 / (1 + F.exp(-margin))).withColumn(
        "passages", significant
    )


def find_maximal_segments(
    positive_spans: Iterable[tuple[int, int, float, float]],
) -> list[tuple]:
    """Return the start, end and score of all maximal-scoring segments, in linear time.

    Each span describes a word with a positive score: its start, its end, and the cumulative score
    before and after it. A segment is merged back through the nearest earlier segment with a lower
    starting total, provided its own ending total is higher.
    """
    # Entries are (start, end, total before, total after, index of last segment that starts lower).
    segments = []
    for start, end, before, after in positive_spans:
        while True:
            prev_idx = len(segments) - 1
            while prev_idx >= 0 and segments[prev_idx][2] >= before:
                prev_idx = segments[prev_idx][4]
            if prev_idx < 0 or segments[prev_idx][3] >= after:
                break
            start, _, before, _, _ = segments[prev_idx]
            del segments[prev_idx:]
        segments.append((start, end, before, after, prev_idx))
    return [(start, end, after - before) for start, end, before, after, _ in segments]


def _tokenize_lowercase(texts: list[bytes]) -> Tokens:
    # The dotted capital I is the only letter that grows when lowercased, which would shift offsets.
    lowered = [
        text.decode(errors="replace").replace("İ", "i").lower().encode()
        for text in texts
    ]
    return tokenize(lowered, marks=False)


def _hash_word_forms(tokens: Tokens) -> np.ndarray:
    """Return a hash matrix with one row for the full words and one row per stem length."""
    return np.stack([tokens.hashes(), *map(tokens.stem_hashes, _STEM_BYTES)]).view(
        np.int64
    )


def _is_first_occurrence(word_hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    return ~pd.Index(word_hashes + group_ids).duplicated()


def _score_forms(
    counts: np.ndarray, class_shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each form's log-odds and strength (its G-statistic if informative, otherwise 0)."""
    clean, toxic = (counts / class_shares + _PRIOR_COUNT).T
    log_odds = np.log(toxic / clean)
    expected = np.maximum(counts.sum(axis=1, keepdims=True), 1) * class_shares
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
    is_informative = (log_odds >= _MIN_LOG_ODDS) & (g_statistic >= _MIN_G_STATISTIC)
    return log_odds, np.where(is_informative, g_statistic, 0.0)


def _scan_passages(tokens: Tokens, scores: np.ndarray) -> list[tuple]:
    continuation_offsets = np.flatnonzero(
        np.frombuffer(tokens.data, np.uint8) >> 6 == 0b10
    )

    def to_code_points(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    scans = []
    for text_start, (first, last) in zip(
        to_code_points(tokens.text_starts), pairwise(tokens.bounds)
    ):
        word_scores = scores[first:last]
        positive_idx = np.flatnonzero(word_scores > 0)
        after = np.cumsum(word_scores)[positive_idx]
        starts = to_code_points(tokens.starts[first + positive_idx]) - text_start
        ends = to_code_points(tokens.ends[first + positive_idx]) - text_start
        spans = zip(
            starts.tolist(),
            ends.tolist(),
            (after - word_scores[positive_idx]).tolist(),
            after.tolist(),
        )
        scans.append((len(word_scores), find_maximal_segments(spans)))
    return scans


def _count_forms(examples: DataFrame) -> DataFrame:
    """Count each `form` in the `clean` and `toxic` examples, counting a word once per example."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                tokens = _tokenize_lowercase(batch["text"][chunk].to_pylist())
                forms = _hash_word_forms(tokens)
                doc_idx = tokens.owners()
                is_first = _is_first_occurrence(forms[0], doc_idx)
                labels = np.tile(
                    batch["label"][chunk].to_numpy()[doc_idx[is_first]], len(forms)
                )
                codes, unique_forms = pd.factorize(forms[:, is_first].ravel())
                counts = np.bincount(
                    2 * codes + labels, minlength=2 * len(unique_forms)
                )
                yield pa.record_batch(
                    {"form": unique_forms, "clean": counts[::2], "toxic": counts[1::2]}
                )

    texts = examples.select("label", utf8_bytes(F.col("text")).alias("text"))
    partial_counts = texts.mapInArrow(
        count_partition, "form long, clean long, toxic long"
    )
    totals = partial_counts.groupBy("form").agg(
        *(F.sum(name).alias(name) for name in ("clean", "toxic"))
    )
    return materialize(totals, "sightings")


def _build_lexicon(form_counts: DataFrame, max_entries: int) -> Lexicon:
    """Build a lexicon of forms that are informative, or would be with one clean example left out."""
    totals = form_counts.agg(F.sum("clean"), F.sum("toxic")).fillna(0).first()
    totals = np.array(totals) + _PRIOR_COUNT
    class_shares = totals / totals.sum()

    @F.arrow_udf("double")
    def compute_strength(clean: pa.Array, toxic: pa.Array) -> pa.Array:
        return pa.array(_score_forms(np.column_stack([clean, toxic]), class_shares)[1])

    strength = compute_strength(F.greatest(F.col("clean") - 1, F.lit(0)), "toxic")
    informative = (
        form_counts.where("toxic > 1")
        .withColumn("strength", strength)
        .where("strength > 0")
    )
    table = informative.orderBy(F.desc("strength"), "form").limit(max_entries).toArrow()
    counts = np.column_stack([table["clean"], table["toxic"]])
    clean_oov_rate, toxic_oov_rate = 1 - counts.sum(axis=0) / totals
    return Lexicon(
        table["form"].to_numpy(),
        counts,
        class_shares,
        log(toxic_oov_rate / clean_oov_rate),
    )


def _fit_extreme_value_distribution(clean_scans: DataFrame) -> ExtremeValueDistribution:
    """Fit the upper tail of the passage scores by maximum likelihood.

    Adds one pseudo-observation with the theoretical decay rate of 1.
    """
    n_words = clean_scans.agg(F.sum("n_words")).first()[0] or 1
    scores = clean_scans.select(F.explode("passages.score").alias("score"))
    threshold = (
        scores.agg(F.percentile(F.round("score", 1), _TAIL_QUANTILE)).first()[0] or 0.0
    )
    tail = scores.where(F.col("score") > threshold)
    count, excess = tail.agg(
        F.count("*") + 1, F.sum(F.col("score") - threshold)
    ).first()
    decay = count / ((excess or 0.0) + 1)
    return ExtremeValueDistribution(decay, log(count / n_words) + decay * threshold)


def _fit_calibration_curve(bins: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Fit a logistic regression to (evidence, toxic count, total count) by damped Newton steps."""
    evidence, n_toxic, n_total = np.array(bins, float).reshape(-1, 3).T
    features = np.column_stack([np.ones_like(evidence), evidence])
    params = np.array(_DEFAULT_CALIBRATION)
    for _ in range(200):
        probability = 0.5 + 0.5 * np.tanh(features @ params / 2)
        gradient = (
            features.T @ (n_total * probability - n_toxic)
            + params
            - _DEFAULT_CALIBRATION
        )
        hessian = features.T * (
            n_total * probability * (1 - probability)
        ) @ features + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params -= step / (1 + np.linalg.norm(step))
    return float(params[0]), max(float(params[1]), 0.0)
