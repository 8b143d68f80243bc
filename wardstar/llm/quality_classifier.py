"""Text quality classifier: logistic regression on hashed word unigrams and bigrams.

Trained with FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the
trenches", 2013), whose L1 regularisation leaves most weights at exactly zero.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.batches import map_texts, chunk_slices, utf8_bytes
from wardstar.llm.corpus import MAX_EXAMPLES, prepare_training_examples
from wardstar.llm.hashing import ngram_buckets
from wardstar.sources.scratch import scratch_scope

# Documents scoring below this threshold are rejected. Set under 0.5 to keep borderline documents.
MIN_QUALITY = 0.3

# Count added to feature 0, the intercept, for every text. It dominates in very short texts.
_CONSTANT_COUNT = 4

# Learner states are split into this many blocks so they can be averaged in parallel.
_STATE_BLOCKS = 64


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: `2 ** bits` features, with the data split across `learners`."""

    bits: int = 18
    learners: int = 16
    epochs: int = 4
    alpha: float = 30.0
    beta: float = 3.0
    l1: float = 0.005
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute regularised weights from accumulated gradients `z` and squared gradients `n`."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self,
        state: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        label: int,
        cost: float,
    ) -> None:
        """Update the `z` and `n` rows of `state` in place with one example weighted by `cost`."""
        z, n = state[0][features], state[1][features]
        weights = self.weights(z, n)
        gradient = cost * (_sigmoid(weights.dot(values)) - label) * values
        new_n = n + gradient * gradient
        state[0][features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1][features] = new_n


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """Logistic regression with one weight per hash bucket. The bucket count is a power of two."""

    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality. Null is treated as empty."""
        bits = len(self.weights).bit_length() - 1

        def score_texts(texts: list[bytes]) -> np.ndarray:
            offsets, features, values = _sparse_vectors(texts, bits)
            return _sigmoid(
                np.add.reduceat(self.weights[features] * values, offsets[:-1])
            )

        return map_texts(text, score_texts, "double")


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    ftrl: FtrlConfig = FtrlConfig(),
) -> QualityClassifier:
    """Train a classifier on at most `max_examples` documents labelled good (1) or bad (0).

    `labels` has columns `doc_id` and `label`. Rows containing a null are ignored, and texts are
    deduplicated. The minority class is upweighted to balance the classes. With no training
    examples, every score is 0.5.

    In each epoch, every learner starts from the global state and runs FTRL over its own partition,
    then Spark averages the resulting states. Only the fixed-size average is collected.
    """
    state = np.zeros((2, 1 << ftrl.bits))
    with scratch_scope(docs.sparkSession):
        examples = prepare_training_examples(docs, labels, max_examples, ftrl.learners)
        counts = dict(examples.groupBy("label").count().collect())
        class_weights = {
            label: max(counts.values()) / count for label, count in counts.items()
        }
        for _ in range(ftrl.epochs if counts else 0):
            state = _train_epoch(examples, state, class_weights, ftrl)
    return QualityClassifier(ftrl.weights(*state))


def _train_epoch(
    examples: DataFrame,
    global_state: np.ndarray,
    class_weights: dict[int, float],
    ftrl: FtrlConfig,
) -> np.ndarray:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, part_examples in groupby(
            _vectorize_examples(batches, ftrl.bits), itemgetter(0)
        ):
            state = global_state.copy()
            for _, label, features, values in part_examples:
                ftrl.learn(state, features, values, label, class_weights[label])
            blocks = np.array_split(state.astype("<f4").ravel(), _STATE_BLOCKS)
            columns = (
                [part] * len(blocks),
                range(len(blocks)),
                [b.tobytes() for b in blocks],
            )
            yield pa.record_batch(
                list(map(pa.array, columns)), ["part", "block", "values"]
            )

    def average_block(block: pa.Table) -> pa.Table:
        buffers = block.sort_by("part")["values"].to_pylist()
        mean = np.mean(
            [np.frombuffer(buffer, "<f4") for buffer in buffers], axis=0, dtype="<f8"
        )
        return pa.table({"block": block["block"][:1], "values": [mean.tobytes()]})

    texts = examples.withColumn("text", utf8_bytes(F.col("text")))
    states = texts.mapInArrow(train_partition, "part long, block long, values binary")
    averaged = states.groupBy("block").applyInArrow(
        average_block, "block long, values binary"
    )
    blocks = [np.frombuffer(values, "<f8") for _, values in sorted(averaged.collect())]
    return np.concatenate(blocks).reshape(global_state.shape)


def _vectorize_examples(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[tuple]:
    """Yield `(part, label, features, values)` for each example."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            columns = batch[chunk].to_pydict()
            offsets, features, values = _sparse_vectors(columns["text"], bits)
            for part, label, span in zip(
                columns["part"], columns["label"], pairwise(offsets)
            ):
                yield part, label, features[slice(*span)], values[slice(*span)]


def _sparse_vectors(texts: Sequence[bytes], bits: int) -> tuple[np.ndarray, ...]:
    """Return L2-normalised n-gram counts in CSR format, as `(offsets, features, values)`.

    The entries for text `i` are at `offsets[i]:offsets[i + 1]`.
    """
    row_ids, buckets = ngram_buckets(texts, bits)
    intercept_keys = np.repeat(np.arange(len(texts)) << bits, _CONSTANT_COUNT)
    keys = np.concatenate([row_ids << bits | buckets, intercept_keys])
    keys, counts = np.unique(keys, return_counts=True)
    row_ids = keys >> bits
    values = (
        counts / np.sqrt(np.bincount(row_ids, np.square(counts, dtype=float)))[row_ids]
    )
    return (
        np.searchsorted(row_ids, np.arange(len(texts) + 1)),
        keys & ((1 << bits) - 1),
        values,
    )


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)
