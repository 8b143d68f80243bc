"""Test HMM forward-backward against path enumeration, and scores against naive implementations."""

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.documents import (
    ascii_lower,
    documents,
    is_held_out,
    edge_case_rows,
    generate_text,
    read_rows,
    split_words,
    write_corpus,
)
from tests.support import collect_sorted_rows
from wardstar.llm import count_shards, language_model, markov, queries
from wardstar.llm.language_model import (
    TrainingConfig,
    score_texts,
    train_language_model,
)
from wardstar.llm.markov import HmmParams

END_TOKEN = "\n"


def reference_tokenize(text: str | None) -> list[str]:
    return [*split_words(ascii_lower(text)), END_TOKEN]


def base_score(tokens: list[str], counts: Counter) -> float:
    total = counts.total() + 0.1 * (len(counts) + 1)
    return sum(math.log10((counts[token] + 0.1) / total) for token in tokens)


@pytest.mark.parametrize("symbols_per_sweep", [4, 1_000])
def test_forward_backward_matches_path_enumeration(monkeypatch, symbols_per_sweep):
    monkeypatch.setattr(markov, "_SYMBOLS_PER_SWEEP", symbols_per_sweep)
    dirichlet = np.random.default_rng(0).dirichlet
    model = HmmParams(
        dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3).T
    )
    sequences = [[2], [0, 1, 3, 3, 0], [1, 1], [3, 0, 2, 1, 1], [0, 2, 2]]

    likelihoods = []
    expected = HmmParams(*map(np.zeros_like, model))
    for symbols in sequences:
        path_probs = {
            path: model.start[path[0]]
            * math.prod(model.moves[transition] for transition in pairwise(path))
            * math.prod(model.emits[emission] for emission in zip(symbols, path))
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, probability in path_probs.items():
            posterior = probability / likelihoods[-1]
            expected.start[path[0]] += posterior
            np.add.at(expected.moves, (list(path[:-1]), list(path[1:])), posterior)
            np.add.at(expected.emits, (symbols, list(path)), posterior)

    batch = np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    assert markov.log10_likelihoods(model, *batch) == pytest.approx(
        np.log10(likelihoods)
    )
    counts = HmmParams(*map(np.zeros_like, model))
    markov.add_expected_counts(counts, model, *batch)
    assert np.vstack(counts) == pytest.approx(np.vstack(expected))


def test_scores_match_reference_forward_pass_over_full_texts(spread_out):
    train_rows = [
        (i, generate_text(i, 40).title()) for i in range(60)
    ] + edge_case_rows(100)[:6]
    eval_rows = [*train_rows[:5], (70, "never SEEN ba"), *edge_case_rows(100)]
    config = TrainingConfig(
        states=3, symbols=8, frequent_tokens=30, warm_up_steps=2, passes=1
    )
    model = train_language_model(documents(spread_out, train_rows), config)
    actual = collect_sorted_rows(score_texts(documents(spread_out, eval_rows), model))

    counts = Counter(
        token for _, text in train_rows for token in reference_tokenize(text)
    )
    top_tokens = model.vocabulary.tokens[:8].to_pylist()
    rare_total = (
        sum(n + 0.1 for token, n in counts.items() if token not in top_tokens) + 0.1
    )

    def forward(tokens: list[str]) -> float:
        state_probs = model.chain.start
        log_likelihood = 0.0
        for token in tokens:
            if token in top_tokens:
                state_probs = state_probs * model.chain.emits[top_tokens.index(token)]
            else:
                state_probs = (
                    state_probs
                    * model.chain.emits[8]
                    * (counts[token] + 0.1)
                    / rare_total
                )
            log_likelihood += math.log10(state_probs.sum())
            state_probs = state_probs / state_probs.sum() @ model.chain.moves
        return log_likelihood

    expected = []
    for doc_id, text in eval_rows:
        tokens = reference_tokenize(text)
        n_known = sum(token in counts for token in tokens)
        score = forward(tokens)
        scores = base_score(tokens, counts), score, 10 ** (-score / len(tokens))
        expected.append((doc_id, len(tokens), n_known, *scores))
    expected.sort(key=lambda row: (row[0] is not None, row))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected
    ]
    assert model.chain.emits.sum(axis=0) == pytest.approx(1)


@pytest.mark.parametrize("symbols", [8, 256])
def test_training_pass_matches_full_batch_baum_welch_step(spread_out, symbols):
    rows = [(i, generate_text(i, 200)) for i in range(30)] + edge_case_rows(100)
    docs = documents(spread_out, rows).repartition(3)
    config = TrainingConfig(states=3, symbols=symbols, warm_up_steps=0, passes=0)
    before = train_language_model(docs, config)
    after = train_language_model(docs, config._replace(passes=1)).chain

    symbol_ids = {
        token: n
        for n, token in enumerate(before.vocabulary.tokens[:symbols].to_pylist())
    }
    sequences = [
        [symbol_ids.get(token, symbols) for token in reference_tokenize(text)]
        for _, text in rows
    ]
    batch = np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    counts = HmmParams(*map(np.zeros_like, before.chain))
    markov.add_expected_counts(counts, before.chain, *batch)
    transitions = counts.moves + 0.1
    assert after.moves == pytest.approx(
        transitions / transitions.sum(axis=1, keepdims=True), rel=1e-9
    )
    gains = markov.log10_likelihoods(after, *batch) - markov.log10_likelihoods(
        before.chain, *batch
    )
    assert gains.sum() > 0


def test_hidden_states_distinguish_words_in_large_vocabulary(spark):
    # Two synthetic languages, each with 10,000 equally frequent words.
    texts = [
        " ".join(f"{n:04}{language}" for n in range(start, 10_000, 50))
        for start, language in product(range(50), "xy")
    ]
    config = TrainingConfig(states=3, frequent_tokens=5_000, warm_up_steps=0, passes=1)
    model = train_language_model(documents(spark, enumerate(3 * texts)), config)
    eval_rows = [(1, "0000x 9950x 9951y 0001y"), (2, "0000x 9951y 9950x 0001y")]
    original, swapped = score_texts(documents(spark, eval_rows), model).collect()
    assert original.base_score == pytest.approx(swapped.base_score)
    assert original.score != pytest.approx(swapped.score)


def test_sharded_training_and_scoring_match_single_emission_table(
    spread_out, monkeypatch
):
    monkeypatch.setattr(language_model, "_PORTION_BYTES", 1_000)
    monkeypatch.setattr(language_model, "_BLOCK_TOKENS", 500)
    monkeypatch.setattr(count_shards, "_SHARD_ROWS", 16)
    train_rows = [(i, generate_text(i, 200)) for i in range(40)] + edge_case_rows(100)[
        :6
    ]
    eval_rows = [*train_rows, (70, "never SEEN ba"), (71, generate_text(71, 3_000))]
    docs = documents(spread_out, train_rows).coalesce(2)
    config = TrainingConfig(states=3, frequent_tokens=30, warm_up_steps=0, passes=0)
    initial = train_language_model(docs, config)
    model = train_language_model(docs, config._replace(passes=2))

    counts = Counter(
        token for _, text in train_rows for token in reference_tokenize(text)
    )
    frequent_tokens = initial.vocabulary.tokens.to_pylist()
    tail_tokens = [
        token for token, n in counts.items() if n >= 3 and token not in frequent_tokens
    ]
    assert len(tail_tokens) == model.vocabulary.tail_words > 100
    symbol_ids = {
        token: n for n, token in enumerate([*frequent_tokens, None, *tail_tokens])
    }
    weights = np.array([counts[token] + 0.1 for token in symbol_ids])
    weights[30] += sum(
        n + 0.1 for token, n in counts.items() if token not in symbol_ids
    )
    unigrams = np.outer(weights / weights.sum(), np.ones(3))

    def encode_batch(rows: list[tuple]) -> tuple:
        sequences = [
            [symbol_ids.get(token, 30) for token in reference_tokenize(text)]
            for _, text in rows
        ]
        return np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])

    tail_emissions = (
        0.1
        * len(symbol_ids)
        * unigrams[31:]
        / (initial.state_totals + 0.1 * len(symbol_ids))
    )
    hmm = initial.chain._replace(emits=np.vstack([initial.chain.emits, tail_emissions]))
    assert hmm.emits.sum(axis=0) == pytest.approx(1)
    for _ in range(2):
        stats = HmmParams(
            np.full(3, 0.1), np.full((3, 3), 0.1), 0.1 * len(symbol_ids) * unigrams
        )
        markov.add_expected_counts(stats, hmm, *encode_batch(train_rows))
        hmm = HmmParams(
            *(n / n.sum(axis, keepdims=True) for n, axis in zip(stats, (0, 1, 0)))
        )

    expected = {}
    for (doc_id, text), score in zip(
        eval_rows, markov.log10_likelihoods(hmm, *encode_batch(eval_rows))
    ):
        rare_probs = [
            (counts[t] + 0.1) / weights[30]
            for t in reference_tokenize(text)
            if t not in symbol_ids
        ]
        expected[doc_id] = score + np.log10(rare_probs).sum()
    actual = collect_sorted_rows(
        score_texts(documents(spread_out, eval_rows), model), "doc_id", "score"
    )
    assert dict(actual) == pytest.approx(expected, rel=1e-7)


def test_blocks_are_processed_in_bounded_batches(spark, monkeypatch):
    docs = documents(
        spark, [(i, generate_text(i, 100 + i)) for i in range(200)]
    ).coalesce(1)
    config = TrainingConfig(states=3, frequent_tokens=30, warm_up_steps=0, passes=1)
    expected = collect_sorted_rows(
        score_texts(docs, train_language_model(docs, config))
    )

    def count_with_size_check(counts, chain, symbols, *args):
        assert len(symbols) < 3_000
        markov.add_expected_counts(counts, chain, symbols, *args)

    def score_with_size_check(chain, symbols, *args):
        assert len(symbols) < 3_000
        return markov.log10_likelihoods(chain, symbols, *args)

    monkeypatch.setattr(language_model, "_PORTION_BYTES", 8_000)
    monkeypatch.setattr(language_model, "add_expected_counts", count_with_size_check)
    monkeypatch.setattr(language_model, "log10_likelihoods", score_with_size_check)
    actual = collect_sorted_rows(score_texts(docs, train_language_model(docs, config)))
    assert actual == [pytest.approx(row, rel=1e-9) for row in expected]


def test_task_loads_only_subset_of_large_vocabulary(spark, monkeypatch):
    # 700,000 synthetic words. Each occurs three times, enough to get its own emission probabilities.
    words_expr = (
        "array_join(transform(sequence(id * 100, id * 100 + 99), n -> hex(n)), ' ')"
    )
    docs = spark.range(7_000, numPartitions=1)
    docs = docs.selectExpr("id AS doc_id", f"repeat({words_expr} || ' ', 3) AS text")

    def score_with_size_check(chain, *args):
        assert len(chain.emits) < 350_000
        return markov.log10_likelihoods(chain, *args)

    monkeypatch.setattr(language_model, "_PORTION_BYTES", 1 << 20)
    monkeypatch.setattr(language_model, "log10_likelihoods", score_with_size_check)
    config = TrainingConfig(states=2, frequent_tokens=30, warm_up_steps=0, passes=0)
    model = train_language_model(docs, config)
    assert model.vocabulary.tail_words == 700_000 - 29
    actual = collect_sorted_rows(
        score_texts(docs, model), "doc_id", "n_tokens", "n_known"
    )
    assert actual == [(doc_id, 301, 301) for doc_id in range(7_000)]


def test_hmm_outperforms_unigram_baseline_on_held_out_texts(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    texts = dict(read_rows(data_dir, "documents", "doc_id", "text"))
    counts = Counter(
        t
        for i, text in texts.items()
        if not is_held_out(i, 10)
        for t in reference_tokenize(text)
    )
    rows = queries.language_model_scores(spark, str(data_dir)).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert {row.train_tokens for row in rows} == {counts.total()}

    held_out = [row for row in rows if row.held_out]
    assert all(is_held_out(row.doc_id, 10) for row in held_out)
    for row in held_out:
        assert row.base_score == pytest.approx(
            base_score(reference_tokenize(texts[row.doc_id]), counts)
        )
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.2 * sum(row.n_tokens for row in held_out)


def test_model_trained_on_empty_corpus_returns_finite_scores(spark):
    model = train_language_model(
        documents(spark, []), TrainingConfig(warm_up_steps=0, passes=1)
    )
    [row] = score_texts(documents(spark, [(1, "a b")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, pytest.approx(0))
    assert -math.inf < row.score < 0


def test_empty_corpus(spark, tmp_path):
    assert (
        queries.language_model_scores(spark, write_corpus(tmp_path, [])).collect() == []
    )
