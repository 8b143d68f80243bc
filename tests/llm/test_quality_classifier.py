"""Test that the classifier follows the published FTRL update rule and generalizes to held-out data."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.documents import (
    documents,
    is_held_out,
    labels,
    edge_case_rows,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import physical_plan, collect_sorted_rows, collect_sorted_values
from wardstar.llm import queries
from wardstar.llm.corpus import sample_labelled_texts, read_training_labels
from wardstar.llm.quality_classifier import FtrlConfig, train_quality_classifier


def spam(seed: int) -> str:
    return " $$$ ".join(generate_text(seed, 40).split())


def test_ftrl_updates_match_per_coordinate_reference():
    ftrl = FtrlConfig(alpha=0.5, beta=1.0, l1=0.3, l2=0.1)
    rng = random.Random(0)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6
    for _ in range(200):
        example = {feature: rng.random() for feature in rng.sample(range(6), 3)}
        label = int(0 in example)
        ftrl.learn(
            state, np.array([*example]), np.array([*example.values()]), label, cost=1
        )

        weights = dict.fromkeys(example, 0.0)
        for i in (i for i in example if abs(z[i]) > 0.3):
            weights[i] = -(z[i] - math.copysign(0.3, z[i])) / (
                (1 + math.sqrt(n[i])) / 0.5 + 0.1
            )
        predicted = 1 / (1 + math.exp(-sum(weights[i] * x for i, x in example.items())))
        for i, x in example.items():
            gradient = (predicted - label) * x
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * weights[i]
            )
            n[i] += gradient**2
    assert state == pytest.approx(np.array([z, n]))


def test_held_out_accuracy_meets_threshold(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    scored = {
        row.doc_id: row
        for row in queries.quality_scores(spark, str(data_dir)).collect()
    }
    assert sorted(scored) == sorted(
        doc_id for (doc_id,) in read_rows(data_dir, "documents", "doc_id")
    )
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored.values())
    assert all(row.predicted == (row.score >= 0.3) for row in scored.values())
    label_rows = read_rows(data_dir, "labels", "doc_id", "quality")
    correct = [
        scored[doc_id].predicted == label
        for doc_id, label in label_rows
        if is_held_out(doc_id)
    ]
    assert sum(correct) >= 0.97 * len(correct)


def test_training_labels_exclude_held_out_documents(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [], [(doc_id, 1, 0) for doc_id in range(50)])
    expected = [doc_id for doc_id in range(50) if not is_held_out(doc_id)]
    assert (
        collect_sorted_values(
            read_training_labels(spark, data_dir, "quality"), "doc_id"
        )
        == expected
    )


def test_labelled_sample_respects_size_limit(spark):
    docs = documents(spark, [(doc_id, str(doc_id)) for doc_id in range(500)])
    assert (
        sample_labelled_texts(
            docs, labels(spark, [(i, i % 2) for i in range(500)]), 40
        ).count()
        == 40
    )


def test_edge_case_scores_are_independent_of_partitioning(spark, spread_out):
    rows = [
        (i, spam(i) if i % 4 == 0 else generate_text(i, 60)) for i in range(160)
    ] + edge_case_rows(200)
    label_rows = [
        *((i, int(i % 4 > 0)) for i in range(120)),
        (1, 1),
        (200, 1),
        (None, 0),
        (130, None),
    ]

    def train_and_score(session, n_partitions: int) -> list[tuple]:
        docs = documents(session, rows).repartition(n_partitions)
        model = train_quality_classifier(
            docs, labels(session, label_rows), ftrl=FtrlConfig(bits=14, epochs=2)
        )
        scored = documents(session, rows).select(
            "doc_id", "text", model.score(F.col("text"))
        )
        assert "Exchange" not in physical_plan(scored)
        return collect_sorted_rows(scored)

    actual = train_and_score(spark, 1)
    assert actual == train_and_score(spread_out, 5)
    score_by_text = {text: score for _, text, score in actual}
    assert len(actual) == len(rows) and all(
        0 <= score <= 1 for score in score_by_text.values()
    )
    assert score_by_text[None] == score_by_text[""]
    assert all((score_by_text[text] >= 0.3) == (i % 4 > 0) for i, text in rows[120:160])


def test_accepts_all_documents_when_labels_are_empty(spark, tmp_path):
    scored = queries.quality_scores(
        spark, write_corpus(tmp_path, [(1, "a"), (2, None)])
    )
    assert collect_sorted_rows(scored, "score", "predicted") == [(0.5, 1), (0.5, 1)]


def test_empty_corpus(spark, tmp_path):
    assert (
        queries.quality_scores(spark, write_corpus(tmp_path, [], [(1, 1, 0)])).collect()
        == []
    )
