"""Toxic passages are detected at any position in a document. The toxic terms are synthetic."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from tests.llm.documents import (
    documents,
    is_held_out,
    labels,
    edge_case_rows,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import physical_plan, collect_sorted_rows
from wardstar.llm import queries
from wardstar.llm.toxicity import (
    find_maximal_segments,
    score_toxicity,
    train_toxicity_model,
)

TOXIC_PHRASE = "Grumblewort, you snarkish blätherer"


def reference_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find maximal segments by taking the shortest top-scoring one and recursing on each side."""
    spans = [(i, j) for i in range(start, end) for j in range(i + 1, end + 1)]
    i, j = max(
        spans, key=lambda s: (sum(scores[slice(*s)]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[i:j]) <= 0:
        return []
    left = reference_segments(scores, start, i)
    right = reference_segments(scores, j, end)
    return [*left, (i, j, sum(scores[i:j])), *right]


def test_maximal_segments_match_reference():
    rng = random.Random(0)
    for _ in range(2_000):
        scores = [rng.choice([-4, -2, -1, 1, 2, 3]) for _ in range(rng.randrange(16))]
        cumsum = list(accumulate(scores, initial=0))
        positive_segments = [
            (i, i + 1, cumsum[i], cumsum[i + 1])
            for i, score in enumerate(scores)
            if score > 0
        ]
        assert find_maximal_segments(positive_segments) == reference_segments(
            scores, 0, len(scores)
        )


@pytest.fixture(scope="module")
def model(spread_out):
    rows = [
        (i, f"{generate_text(i, 80)} {TOXIC_PHRASE if i % 5 == 0 else ''}")
        for i in range(200)
    ]
    label_rows = [
        *((i, int(i % 5 == 0)) for i in range(200)),
        (None, 1),
        (300, 0),
        (301, 1),
        (302, None),
    ]
    docs = documents(spread_out, rows + edge_case_rows(300))
    return train_toxicity_model(docs, labels(spread_out, label_rows))


def test_locates_all_toxic_passages_in_long_text(spark, model):
    text = f"İé𝒳 {generate_text(1, 9_000)} {TOXIC_PHRASE}! {generate_text(2, 9_000)} {TOXIC_PHRASE.upper()}"
    scored_df = score_toxicity(documents(spark, [(1, "é" * 9), (2, text)]), model)
    assert physical_plan(scored_df, "simple").count("ArrowEvalPython") == 1
    _, (score, passages) = collect_sorted_rows(scored_df, "score", "passages")
    assert [text[span.start : span.end] for span in passages] == [
        TOXIC_PHRASE,
        TOXIC_PHRASE.upper(),
    ]
    assert score > 0.9


def test_unseen_inflections_match_by_stem(spark, model):
    text = f"{generate_text(1, 50)} grumbleworts snarkishly"
    [(passages,)] = collect_sorted_rows(
        score_toxicity(documents(spark, [(1, text)]), model), "passages"
    )
    assert [text[span.start : span.end] for span in passages] == [
        "grumbleworts snarkishly"
    ]


def test_expected_passage_count_scales_with_text_length(spark, model):
    rows = [
        (length, f"{generate_text(1, length - 4)} {TOXIC_PHRASE}")
        for length in (50, 5_000)
    ]
    short, long = collect_sorted_rows(
        score_toxicity(documents(spark, rows), model), "doc_id", "passages"
    )
    assert long[1][0].expected == pytest.approx(100 * short[1][0].expected)


def test_non_toxic_edge_cases_have_no_passages(spark, model):
    docs = documents(spark, edge_case_rows(0))
    scored_df = score_toxicity(
        docs.selectExpr("*", "'old' AS score", "'old' AS passages"), model
    )
    assert scored_df.columns == [*docs.columns, "score", "passages"]
    actual = collect_sorted_rows(scored_df, "score", "passages")
    assert len(actual) == docs.count()
    assert all(0 <= score < 0.1 and passages == [] for score, passages in actual)


def test_held_out_predictions_meet_recall_and_specificity_thresholds(
    spark, sample_data
):
    data_dir = sample_data / "sf0.1"
    predicted = dict(
        collect_sorted_rows(
            queries.toxicity_scores(spark, str(data_dir)), "doc_id", "predicted"
        )
    )
    label_rows = read_rows(data_dir, "labels", "doc_id", "toxic")
    confusion_matrix = Counter(
        (label, predicted[i]) for i, label in label_rows if is_held_out(i)
    )
    assert confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] >= 99 * confusion_matrix[0, 1]


@pytest.mark.parametrize("rows", [[], [(1, TOXIC_PHRASE)]])
def test_empty_or_unlabelled_corpus(spark, tmp_path, rows):
    scored_df = queries.toxicity_scores(spark, write_corpus(tmp_path, rows))
    assert collect_sorted_rows(scored_df, "predicted", "passages") == [(0, "")] * len(
        rows
    )
