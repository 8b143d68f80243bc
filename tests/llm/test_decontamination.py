"""Test benchmark leak detection against a brute-force comparison of all document-item pairs."""

import random

import pytest
import regex

from tests.llm.documents import documents, edge_case_rows, generate_text, read_rows
from tests.support import create_df, physical_plan, collect_sorted_rows
from wardstar.llm import queries
from wardstar.llm.decontamination import drop_contaminated, find_leaks
from wardstar.operators import joins

PROMPT = "Which of the following answers is the right one"


def find_leaks_brute_force(docs: list[tuple], items: list[tuple]) -> set[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())

    normalized_docs = [
        (doc_id, f" {' '.join(tokenize(text))} ") for doc_id, text in docs
    ]
    leaks = set()
    for item_id, text in items:
        words = tokenize(text)
        shingles = {
            " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }
        for doc_id, doc_text in normalized_docs:
            overlap = sum(f" {shingle} " in doc_text for shingle in shingles)
            if overlap and 5 * overlap >= 4 * len(shingles):
                leaks.add((doc_id, item_id, overlap / len(shingles)))
    return leaks


def create_items_df(spark, rows):
    return create_df(spark, "item_id long, text string", rows)


@pytest.fixture(scope="module")
def planted() -> tuple[list[tuple], list[tuple]]:
    """Documents and the variable-length items injected into them: intact, truncated, edited or split."""
    rng = random.Random(1)
    texts = [
        generate_text(1_000 + n_words, n_words)
        for n_words in (3, 5, 6, 9, 14, 20, 37, 70, 300)
    ]
    texts += [f"{PROMPT}: {generate_text(seed, 12)}" for seed in range(2_000, 2_004)]
    docs = []
    for doc_id in range(260):
        words = rng.choice(texts).split()
        position = rng.randrange(len(words))
        variants = [
            words,
            [word.upper() + ",\n" for word in words],
            words[: round(len(words) * rng.uniform(0.7, 0.95))],
            [*words[:position], "changed", *words[position + 1 :]],
            [*words[position:], generate_text(doc_id, 40), *words[: position + 4]],
        ]
        padding = generate_text(doc_id, rng.choice([0, 10, 2_000]))
        docs.append(
            (doc_id, " ".join([PROMPT, padding, *rng.choice(variants), padding]))
        )
    docs += [
        (300, texts[0]),
        (301, texts[4]),
        (301, texts[4]),
        (None, texts[5]),
        *edge_case_rows(400),
    ]
    return docs, [
        *enumerate(texts),
        (4, texts[4]),
        (None, texts[6]),
        (50, None),
        (51, " ?! "),
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 1_000_000])
def test_leaks_match_brute_force(spread_out, planted, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    docs, items = planted
    leaks = find_leaks(documents(spread_out, docs), create_items_df(spread_out, items))
    actual = collect_sorted_rows(leaks, "doc_id", "item_id", "containment")
    expected = find_leaks_brute_force(docs, items)
    assert (set(actual), len(actual)) == (expected, len(expected))
    assert any(containment < 1 for *_, containment in actual)
    assert "Python" not in physical_plan(leaks)


def test_drops_only_contaminated_rows(spark):
    item = generate_text(1, 20)
    clean_rows = [
        (1, "same id, other text"),
        (None, None),
        (2, generate_text(2, 50)),
        (2, generate_text(2, 50)),
    ]
    docs = documents(spark, [(1, f"Quiz: {item}."), (None, item), *clean_rows])
    decontaminated = drop_contaminated(docs, create_items_df(spark, [(1, item)]))
    assert collect_sorted_rows(decontaminated) == collect_sorted_rows(
        documents(spark, clean_rows)
    )


def test_empty_corpus_or_benchmark(spark):
    assert (
        find_leaks(documents(spark, []), create_items_df(spark, [(1, "a b")])).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, "a b")]), create_items_df(spark, [])
        ).count()
        == 1
    )


def test_query_matches_brute_force_on_sample_corpus(spark, sample_data):
    data_dir = sample_data / "sf0.001"
    expected = find_leaks_brute_force(
        read_rows(data_dir, "documents", "doc_id", "text"),
        read_rows(data_dir, "benchmark", "item_id", "text"),
    )
    leaks = queries.benchmark_leaks(spark, str(data_dir))
    assert (
        collect_sorted_rows(leaks, "doc_id", "item_id", "containment")
        == sorted(expected)
        != []
    )
