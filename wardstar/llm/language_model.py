"""Score texts by their likelihood under a hidden Markov model (HMM) trained on the corpus.

Texts are split on ASCII whitespace, lowercased (A to Z only) and terminated with an end token.
The hidden states emit the end token, every word seen at least three times, and one shared symbol
for all rarer words. That symbol's probability is divided among the rare words by corpus count, so
the model assigns a probability to the actual text. All unseen words are treated as a single
additional word.

The emission vocabulary grows with the corpus, so per-state counts are stored in a table. Texts are
processed in blocks, and each block looks up the counts for its own words with a join. A task holds
one block's words in memory at a time and streams its texts in batches.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import cycle, pairwise
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from wardstar.llm import count_shards
from wardstar.llm.batches import groups, chunk_slices, utf8_bytes
from wardstar.llm.markov import (
    HmmParams,
    Workspace,
    add_expected_counts,
    log10_likelihoods,
)
from wardstar.operators.numbering import number_rows
from wardstar.session import overriding
from wardstar.sources.scratch import materialize, new_scratch_path, scratch_scope

# Pseudocount added to every token, seen or unseen.
SMOOTHING = 0.1

# Words never contain whitespace, so this end-of-text marker cannot collide with one.
_END_TOKEN = "\n"

_MIN_FREQUENT_COUNT = 3
_INITIAL_SELF_TRANSITION_PROB = 0.99
_PORTION_BYTES = 6 << 20

# Larger blocks amortize the cost of each forward-backward step and shuffle each word less often.
_BLOCK_TOKENS = 1 << 23
# Each word outside the ranked vocabulary may add a row to the emission matrix held by a task.
_MAX_UNRANKED_PER_BLOCK = 1 << 19
_MIN_TASKS = 4

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class TrainingConfig(NamedTuple):
    """Model size and training hyperparameters."""

    states: int = 12
    symbols: int | None = None
    """If set, shrink the model so only this many of the `frequent_tokens` get their own symbol."""
    frequent_tokens: int = 1 << 18
    """Maximum number of tokens sent to every task. The rest are looked up with a join."""
    warm_up_steps: int = 4
    """Number of model updates in the first pass, each on a separate split of the texts."""
    passes: int = 2
    """Number of Baum-Welch iterations over all texts after the warm-up."""
    seed: int = 0


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The end token and frequent words in rank order. Ranks >= `rare` share the symbol `rare`.

    Higher symbols belong to the `tail_words`, which the model emits but which are not stored here.
    """

    tokens: pa.Array
    counts: np.ndarray
    rare: int
    train_tokens: int
    distinct_tokens: int
    tail_words: int
    tail_tokens: int

    def symbol_weights(self) -> np.ndarray:
        """Return the smoothed count of each symbol through `rare`, which also covers unseen words."""
        head_counts = self.counts[: self.rare]
        n_rare_words = (
            self.distinct_tokens - np.count_nonzero(head_counts) - self.tail_words
        )
        rare_count = self.train_tokens - head_counts.sum() - self.tail_tokens
        return np.append(
            head_counts + SMOOTHING, rare_count + SMOOTHING * (n_rare_words + 1)
        )


class LanguageModel(NamedTuple):
    chain: HmmParams
    """HMM parameters. After training, includes emissions for symbols through `vocabulary.rare`."""
    vocabulary: Vocabulary
    token_counts: DataFrame
    """Every training `token` with its `count` and, for tail words, its `symbol`."""
    state_counts: DataFrame
    """Expected emission counts per state and symbol, in the `count_shards` format."""
    state_totals: np.ndarray


class _EncodedBlocks(NamedTuple):
    """Encoded texts grouped into blocks. A token's id is its rank, or a block-local id if unranked."""

    texts: DataFrame
    """The `block`, `share`, `doc_id` and `packed` token ids of each text."""
    words: DataFrame
    """The `ids`, `occurrences` and `symbols` of the known tokens in each `block` and `shard`."""


class _TokenBatch(NamedTuple):
    """A batch of texts. The tokens of text `i` are `ids[bounds[i]:bounds[i + 1]]`."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def sums(self, values_by_id: np.ndarray) -> np.ndarray:
        """Look up each token's value and return the sum per text."""
        return np.array(
            [
                values_by_id.take(ids).sum()
                for ids in np.split(self.ids, self.bounds[1:-1])
            ]
        )


class _TaskBlock(NamedTuple):
    """A block loaded in a task. Token id `i` maps to row `row_of[i]` of `chain.emits`."""

    texts: Iterator[_TokenBatch]
    """Single-pass iterator over batches of texts, longest text first."""
    occurrences: np.ndarray
    """Training corpus counts, indexed by token id."""
    row_of: np.ndarray
    chain: HmmParams
    symbols: np.ndarray
    """The global symbol for each row of the block's emission matrix."""


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count all tokens in the `text` column and train the HMM on them with Baum-Welch.

    Null texts are treated as empty, and duplicate rows are counted each time. Each block computes
    partial expected counts, which Spark aggregates into the next counts table. The input is scanned
    twice, once to count and once to encode; the training passes read only the token ids.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.lit(0).alias("doc_id"), utf8_bytes(F.col("text")).alias("text")
    )
    with _limit_resource_usage(spark):
        vocabulary, token_counts = _build_vocabulary(_count_tokens(texts), config)
        n_splits = max(config.warm_up_steps, 1)
        n_tasks = max(
            vocabulary.train_tokens // (n_splits * _BLOCK_TOKENS) + 1, _MIN_TASKS
        )
        partition_id = (
            F.pmod(F.xxhash64("text"), F.lit(n_splits))
            + F.spark_partition_id() % n_tasks * n_splits
        )
        texts = texts.withColumn("part", partition_id.cast("int")).repartitionById(
            n_splits * n_tasks, "part"
        )

        write_counts = _make_counts_writer(spark, config.states)
        with scratch_scope(spark):
            tail_counts = token_counts.where(F.isnotnull("symbol"))
            blocks = _encode_blocks(texts, vocabulary, tail_counts, n_splits)
            steps = [
                _EncodedBlocks(*(df.where(F.col("share") == step) for df in blocks))
                for step in range(config.warm_up_steps)
            ]
            steps += config.passes * [blocks]
            model = _initial_model(vocabulary, token_counts, config, write_counts)
            for step_blocks in steps:
                model = _estimate_model(
                    model, write_counts(_expected_counts(step_blocks, model))
                )

    _, counts = count_shards.collect_head_counts(
        model.state_counts, vocabulary.rare + 1, config.states
    )
    emissions = _make_emission_smoother(model)(counts, vocabulary.symbol_weights())
    return model._replace(chain=model.chain._replace(emits=emissions))


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the `doc_id` and likelihood scores for the full text of each row.

    `score` is the log10 probability under the model, summed exactly over all state paths.
    `base_score` is the log10 probability under a smoothed unigram baseline. `perplexity` is the
    model's per-token perplexity. `n_known` is how many of the `n_tokens` were seen in training.
    A null or empty text consists of only the end token. Duplicate rows are scored separately.
    """
    vocabulary = model.vocabulary
    log_total = log10(
        vocabulary.train_tokens + SMOOTHING * (vocabulary.distinct_tokens + 1)
    )
    rare_symbol = vocabulary.rare
    log_rare_weight = log10(vocabulary.symbol_weights()[-1])

    def score_block(block: _TaskBlock) -> Iterator[pa.RecordBatch]:
        log_counts = np.log10(block.occurrences + SMOOTHING)
        log_probs_given_symbol = np.where(
            block.symbols[block.row_of] == rare_symbol, log_counts - log_rare_weight, 0
        )
        is_known = block.occurrences > 0
        unigram_log_probs = log_counts - log_total
        workspace = Workspace()
        for batch in block.texts:
            emission_rows = block.row_of[batch.ids]
            log_likelihoods = log10_likelihoods(
                block.chain, emission_rows, batch.bounds, workspace
            )
            columns = {
                "doc_id": batch.doc_ids,
                "n_tokens": np.diff(batch.bounds),
                "n_known": batch.sums(is_known),
                "base_score": batch.sums(unigram_log_probs),
                "score": log_likelihoods + batch.sums(log_probs_given_symbol),
            }
            yield pa.record_batch(columns)

    texts = docs.select("doc_id", utf8_bytes(F.col("text")).alias("text"))
    output_schema = f"{_doc_id_ddl(docs)}, n_tokens long, n_known long, base_score double, score double"
    with _limit_resource_usage(docs.sparkSession):
        blocks = _encode_blocks(texts, vocabulary, model.token_counts)
        scored = materialize(
            _map_blocks(blocks, model, score_block, output_schema), "scores"
        )
    return scored.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _limit_resource_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup and cap Arrow batch bytes for steps that materialize their results.

    One row may hold thousands of words, so a row limit alone could put a whole block in one batch.
    """
    return overriding(
        spark,
        {_SHUFFLE_CLEANUP_CONF: "true", _ARROW_BATCH_BYTES_CONF: str(_PORTION_BYTES)},
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words and their bounds. Text `i` spans `bounds[i]:bounds[i + 1]`."""
    parts = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.string(), safe=False))
    )
    # Leading or trailing whitespace produces an empty string.
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    offsets = parts.offsets.to_numpy()
    bounds = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
    return parts.values.filter(is_word), bounds


def _lookup_ranks(
    ranked_tokens: pa.Array, words: pa.Array, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ranks, with an end token appended to each text, and the updated bounds.

    Words missing from `ranked_tokens` get the rank `len(ranked_tokens)`.
    """
    ranks = pc.index_in(words, ranked_tokens).fill_null(len(ranked_tokens)).to_numpy()
    return np.insert(ranks, bounds[1:], 0), bounds + np.arange(len(bounds))


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.Array]:
    return (
        batch[column][chunk]
        for batch in batches
        for chunk in chunk_slices(batch[column], size)
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, bounds in map(
            _split_words, _iter_chunks(batches, "text", _PORTION_BYTES)
        ):
            yield pa.record_batch(pc.value_counts(words).flatten(), ["token", "count"])
            yield pa.record_batch({"token": [_END_TOKEN], "count": [len(bounds) - 1]})

    partial_counts = texts.mapInArrow(count_partition, "token string, count long")
    return materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        "token-counts",
    )


def _build_vocabulary(
    token_counts: DataFrame, config: TrainingConfig
) -> tuple[Vocabulary, DataFrame]:
    """Return the vocabulary and `token_counts` with a `symbol` assigned to each tail word."""
    is_end = F.col("token") == _END_TOKEN
    totals = token_counts.agg(
        F.sum("count"), F.count("*"), F.sum(F.when(is_end, F.col("count")))
    )
    train_tokens, distinct_tokens, end_count = (total or 0 for total in totals.first())
    is_emitted = ~is_end & (F.col("count") >= _MIN_FREQUENT_COUNT)
    frequent = token_counts.where(is_emitted)
    frequent = frequent.where(
        F.col("count") >= _top_k_count_threshold(frequent, config.frequent_tokens)
    )
    top_tokens = (
        frequent.orderBy(F.desc("count"), "token")
        .limit(config.frequent_tokens - 1)
        .toArrow()
    )
    tokens = pa.concat_arrays(
        [pa.array([_END_TOKEN]), *top_tokens["token"].cast(pa.string()).chunks]
    )
    counts = np.append(end_count, top_tokens["count"].to_numpy())
    rare_symbol = min(config.symbols or len(tokens), len(tokens))

    is_tail = is_emitted & F.lit(config.symbols is None)
    if len(top_tokens):
        count = F.col("count")
        last_count = int(counts[-1])
        sorts_after_last = F.col("token").cast("binary") > F.lit(
            tokens[-1].as_buffer().to_pybytes()
        )
        is_tail &= (count < last_count) | (count == last_count) & sorts_after_last
    tail_counts = number_rows(
        token_counts.where(is_tail), ["token"], "symbol", after=rare_symbol
    )
    tail_sizes = (
        total or 0 for total in tail_counts.agg(F.count("*"), F.sum("count")).first()
    )
    vocabulary = Vocabulary(
        tokens, counts, rare_symbol, train_tokens, distinct_tokens, *tail_sizes
    )
    return vocabulary, tail_counts.unionByName(
        token_counts.where(~is_tail), allowMissingColumns=True
    )


def _top_k_count_threshold(token_counts: DataFrame, k: int) -> int:
    """Return a lower bound on the counts of the top `k` tokens, to prune rows before sorting."""
    log2_buckets = token_counts.groupBy(F.floor(F.log2("count"))).agg(
        F.min("count"), F.count("*")
    )
    for _, min_count, n_tokens in sorted(log2_buckets.collect(), reverse=True):
        k -= n_tokens
        if k <= 0:
            return min_count
    return 0


def _initial_model(
    vocabulary: Vocabulary,
    token_counts: DataFrame,
    config: TrainingConfig,
    write_counts: Callable,
) -> LanguageModel:
    """Initialize random emissions and sticky transitions so states quickly specialize by text type."""
    uniform = np.full(config.states, 1 / config.states)
    transitions = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(config.states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) * uniform
    )
    weights = vocabulary.symbol_weights()
    noise = np.random.default_rng(config.seed).exponential(
        size=(len(weights), config.states)
    )
    counts = _normalize(weights[:, np.newaxis] * noise, 0) * weights.sum()
    totals = counts.sum(axis=0)
    partial_counts = count_shards.encode_partial_counts(
        totals[np.newaxis], np.arange(len(counts)), counts
    )
    state_counts = write_counts(
        token_counts.sparkSession.createDataFrame(pa.Table.from_batches(partial_counts))
    )
    hmm = HmmParams(uniform, transitions, np.empty((0, config.states)))
    return LanguageModel(hmm, vocabulary, token_counts, state_counts, totals)


def _estimate_model(model: LanguageModel, state_counts: DataFrame) -> LanguageModel:
    """Re-estimate the model from a table of expected counts (the M-step)."""
    states = len(model.chain.start)
    (state_totals, start_counts, *transition_counts), _ = (
        count_shards.collect_head_counts(state_counts, 0, states)
    )
    hmm = model.chain._replace(
        start=_normalize(start_counts + SMOOTHING, 0),
        moves=_normalize(np.array(transition_counts[:states]) + SMOOTHING, 1),
    )
    return model._replace(
        chain=hmm, state_counts=state_counts, state_totals=state_totals
    )


def _make_counts_writer(
    spark: SparkSession, states: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that aggregates partial counts and writes them to Parquet.

    Writes alternate between two scratch paths, so only the last two tables are retained.
    """
    paths = cycle([new_scratch_path(spark, "state-counts") for _ in range(2)])

    def write_counts(partial_counts: DataFrame) -> DataFrame:
        state_counts = count_shards.sum_partial_counts(partial_counts, states)
        path = next(paths)
        state_counts.write.mode("overwrite").parquet(path)
        return spark.read.schema(state_counts.schema).parquet(path)

    return write_counts


def _make_emission_smoother(
    model: LanguageModel,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that converts symbol counts to emission probabilities in place.

    The counts are smoothed with a prior proportional to the symbol weights.
    """
    vocabulary = model.vocabulary
    total_weight = (
        vocabulary.symbol_weights().sum()
        + vocabulary.tail_tokens
        + SMOOTHING * vocabulary.tail_words
    )
    total_pseudocount = SMOOTHING * (vocabulary.rare + 1 + vocabulary.tail_words)
    prior_scale = total_pseudocount / total_weight
    totals = model.state_totals + total_pseudocount

    def smooth_emissions(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        counts += prior_scale * weights[:, np.newaxis]
        counts /= totals
        return counts

    return smooth_emissions


def _expected_counts(blocks: _EncodedBlocks, model: LanguageModel) -> DataFrame:
    """Compute expected counts per block (the E-step), with emission, start and transition totals."""

    def count_block(block: _TaskBlock) -> Iterator[pa.RecordBatch]:
        # Emissions are accumulated per state, so use column-major order to keep each state contiguous.
        counts = HmmParams(*(np.zeros(param.shape, order="F") for param in block.chain))
        workspace = Workspace()
        for batch in block.texts:
            add_expected_counts(
                counts, block.chain, block.row_of[batch.ids], batch.bounds, workspace
            )
        totals = np.vstack([counts.emits.sum(axis=0), counts.start, counts.moves])
        return count_shards.encode_partial_counts(totals, block.symbols, counts.emits)

    return _map_blocks(blocks, model, count_block, count_shards.PARTIAL_COUNTS_SCHEMA)


def _doc_id_ddl(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"


def _encode_blocks(
    texts: DataFrame, vocabulary: Vocabulary, token_counts: DataFrame, n_splits: int = 1
) -> _EncodedBlocks:
    """Encode each partition as blocks of token ids and join unranked words to `token_counts`.

    All blocks from a partition belong to the same split, recorded in the `share` column.
    """
    ranked_tokens = vocabulary.tokens
    rare_symbol = vocabulary.rare
    output_schema = (
        f"block long, {_doc_id_ddl(texts)}, packed binary, token string, id int, "
        "shard long, ids array<int>, occurrences array<long>, symbols array<long>"
    )
    arrow_schema = to_arrow_schema(DataType.fromDDL(output_schema))

    def iter_block_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        chunks, n_tokens, n_unranked = [], 0, 0
        for batch in batches:
            for chunk in chunk_slices(batch["text"], _PORTION_BYTES):
                words, bounds = _split_words(batch["text"][chunk])
                ranks, bounds = _lookup_ranks(ranked_tokens, words, bounds)
                unranked = words.filter(ranks[ranks > 0] == len(ranked_tokens))
                # Copy the doc ids, since a zero-copy slice would keep the batch's texts in memory.
                chunks.append(
                    (
                        pa.concat_arrays([batch["doc_id"][chunk]]),
                        ranks,
                        bounds,
                        unranked,
                    )
                )
                n_tokens = n_tokens + len(ranks)
                n_unranked = n_unranked + len(unranked)
                if n_tokens >= _BLOCK_TOKENS or n_unranked >= _MAX_UNRANKED_PER_BLOCK:
                    yield chunks
                    chunks, n_tokens, n_unranked = [], 0, 0
        if chunks:
            yield chunks

    def encode_block(block_id: int, chunks: list[tuple]) -> Iterator[pa.RecordBatch]:
        def make_batch(size: int, **columns: Sequence) -> pa.RecordBatch:
            nulls = {field.name: pa.nulls(size, field.type) for field in arrow_schema}
            return pa.record_batch(
                nulls | columns | {"block": np.full(size, block_id)},
                schema=arrow_schema,
            )

        words = pa.concat_arrays(
            [unranked for *_, unranked in chunks]
        ).dictionary_encode()
        word_ids = len(ranked_tokens) + np.arange(len(words.dictionary), dtype=np.int32)
        yield make_batch(len(word_ids), token=words.dictionary, id=word_ids)
        # The last id represents the shared rare symbol and also gives the size of the block's id range.
        last_id = len(ranked_tokens) + len(word_ids)
        [(shard, _)] = count_shards.iter_shard_slices(np.array([rare_symbol]))
        yield make_batch(
            1,
            shard=[shard],
            ids=[[last_id]],
            occurrences=[[0]],
            symbols=[[rare_symbol]],
        )

        local_ids = word_ids[words.indices.to_numpy()]
        is_used = np.zeros(len(ranked_tokens) + 1, bool)
        for doc_ids, ranks, bounds, unranked in chunks:
            is_used[ranks] = True
            ids = ranks.astype("<i4")
            ids[ranks == len(ranked_tokens)], local_ids = np.split(
                local_ids, [len(unranked)]
            )
            packed = [ids[start:end].tobytes() for start, end in pairwise(bounds)]
            yield make_batch(len(packed), doc_id=doc_ids, packed=packed)

        used_ranks = np.flatnonzero(is_used[:-1])
        emitted_ranks = used_ranks[used_ranks < rare_symbol]
        rare_ranks = used_ranks[used_ranks >= rare_symbol]
        yield make_batch(
            1, ids=[rare_ranks], occurrences=[vocabulary.counts[rare_ranks]]
        )
        for shard, shard_slice in count_shards.iter_shard_slices(emitted_ranks):
            ids, counts = (
                emitted_ranks[shard_slice],
                vocabulary.counts[emitted_ranks[shard_slice]],
            )
            yield make_batch(
                1, shard=[shard], ids=[ids], occurrences=[counts], symbols=[ids]
            )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, chunks in enumerate(iter_block_chunks(batches), first_block_id):
            yield from encode_block(block_id, chunks)

    encoded = texts.mapInArrow(encode_partition, output_schema)
    encoded = encoded.withColumn("share", F.spark_partition_id() % n_splits)
    # Use zstd because most ids are small integers, which the default codec compresses poorly.
    path = new_scratch_path(texts.sparkSession, "blocks")
    encoded.write.parquet(path, compression="zstd")
    encoded = texts.sparkSession.read.schema(encoded.schema).parquet(path)
    fields = {"ids": "id", "occurrences": "count", "symbols": "symbol"}
    words = (
        encoded.join(token_counts, "token")
        .groupBy(
            "share",
            "block",
            count_shards.shard_for_symbol(F.col("symbol")).alias("shard"),
        )
        .agg(F.collect_list(F.struct(*fields.values())).alias("words"))
        .withColumns({name: F.col("words")[field] for name, field in fields.items()})
        .drop("words")
    )
    words = materialize(words, "block-words")
    return _EncodedBlocks(
        encoded.where(F.isnotnull("packed")).select(
            "share", "block", "doc_id", "packed"
        ),
        words.union(encoded.where(F.isnotnull("ids")).select(*words.columns)),
    )


def _map_blocks(
    blocks: _EncodedBlocks,
    model: LanguageModel,
    block_fn: Callable[[_TaskBlock], Iterator[pa.RecordBatch]],
    output_schema: str,
) -> DataFrame:
    """Apply `block_fn` to each block, loading only the model parameters for that block's words."""
    start_probs, transitions, _ = model.chain
    states = len(start_probs)
    smooth_emissions = _make_emission_smoother(model)
    rare_symbol = model.vocabulary.rare
    rare_weight = model.vocabulary.symbol_weights()[-1]

    def flatten(lists: pa.ChunkedArray) -> np.ndarray:
        return np.concatenate([chunk.flatten().to_numpy() for chunk in lists.chunks])

    def unpack_batch(batch: pa.RecordBatch) -> _TokenBatch:
        ids = np.frombuffer(
            b"".join(text.as_buffer() for text in batch["packed"]), "<i4"
        )
        ends = np.cumsum(batch["bytes"].to_numpy(), dtype=np.int64) // ids.itemsize
        return _TokenBatch(batch["doc_id"], ids, np.append(0, ends))

    def build_task_block(
        words: pa.Table, text_batches: Iterator[pa.RecordBatch]
    ) -> _TaskBlock:
        known_ids = flatten(words["ids"])
        occurrences = np.zeros(known_ids.max() + 1, np.int64)
        occurrences[known_ids] = flatten(words["occurrences"])

        emitted_words = words.slice(words["shard"].null_count)
        emitted_ids = flatten(emitted_words["ids"])
        symbols = flatten(emitted_words["symbols"])
        id_to_row = np.full(
            len(occurrences), np.argmax(symbols == rare_symbol), np.int32
        )
        id_to_row[emitted_ids] = np.arange(len(symbols))
        weights = np.where(
            symbols == rare_symbol, rare_weight, occurrences[emitted_ids] + SMOOTHING
        )
        hmm = HmmParams(
            start_probs,
            transitions,
            smooth_emissions(count_shards.stack_counts(emitted_words, states), weights),
        )
        return _TaskBlock(
            map(unpack_batch, text_batches), occurrences, id_to_row, hmm, symbols
        )

    def process_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_then_texts = groups(batches, "is_text")
        block = build_task_block(
            pa.Table.from_batches(next(words_then_texts)), next(words_then_texts)
        )
        # The worker would otherwise retain the Arrow memory used to tokenize texts and load words.
        pa.default_memory_pool().release_unused()
        return block_fn(block)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_batches in groups(batches, "block"):
            yield from process_block(block_batches)

    has_symbols = F.isnotnull("shard")
    words = count_shards.with_counts(
        blocks.words.where(has_symbols), model.state_counts, states
    )
    words = words.unionByName(
        blocks.words.where(~has_symbols), allowMissingColumns=True
    )
    combined = words.unionByName(blocks.texts, allowMissingColumns=True)
    combined = combined.withColumns(
        {"is_text": F.isnotnull("packed"), "bytes": F.length("packed")}
    )
    # Words with a null shard come first. Sorting texts by length lets them share forward-backward steps.
    sort_cols = "block", "is_text", F.asc_nulls_first("shard"), F.desc("bytes")
    return (
        combined.repartition("block")
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(process_partition, output_schema)
    )


def _normalize(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
