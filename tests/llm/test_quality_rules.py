"""Text counts match a reference implementation, and the likelihood ratio flags low-quality text."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm.documents import (
    documents,
    is_held_out,
    edge_case_rows,
    generate_text,
    read_rows,
    split_words,
    write_corpus,
)
from tests.support import physical_plan, collect_sorted_rows
from wardstar.llm import queries
from wardstar.llm.quality_rules import (
    TextCounts,
    apply_quality_rules,
    fit_likelihood_ratio,
)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = (text or "").split("\n")
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_text_counts_match_reference(spark):
    rng = random.Random(0)
    parts = ["a ", "b ", "é#", "\n", "\n", "\r", " ", "<|>", "\N{EM SPACE}"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(200)))) for i in range(300)]
    vocab = [f"w{i}" for i in range(76)]
    boundary_cases = [
        vocab[:49],
        vocab[:50],
        vocab[:75] + vocab[:25],
        vocab + vocab[:26],
    ]
    rows += [*enumerate(map(" ".join, boundary_cases), start=300), *edge_case_rows(400)]
    docs = documents(spark, rows)

    result_df = apply_quality_rules(
        docs, fit_likelihood_ratio(docs, documents(spark, []))
    )
    assert "Exchange" not in physical_plan(result_df)
    actual = collect_sorted_rows(
        result_df, "doc_id", *TextCounts._fields, "base_failed", "kept"
    )
    expected_counts = [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    assert Counter(actual) == Counter((*row, not row[-1]) for row in expected_counts)


def test_score_matches_multinomial_log_likelihood_ratio(spread_out):
    trusted = ["a b c", "a b"]
    raw = ["a b c", "a b", "x y x", "c x"]

    def ngrams(*texts: str) -> list:
        return [
            ngram
            for text in texts
            for ngram in (*text.split(), *pairwise(text.split()))
        ]

    def log_ratio(ngram, buckets: int = 2**16) -> float:
        p_raw = (ngrams(*raw).count(ngram) + 1) / (len(ngrams(*raw)) + buckets)
        n_trusted = ngrams(*trusted).count(ngram)
        return math.log(
            (n_trusted + buckets * p_raw) / (len(ngrams(*trusted)) + buckets) / p_raw
        )

    docs = documents(spread_out, enumerate(raw))
    model = fit_likelihood_ratio(
        docs, documents(spread_out, enumerate(trusted)), bits=16
    )
    actual = [
        score
        for _, score in collect_sorted_rows(
            docs.select("doc_id", model.score(F.col("text")))
        )
    ]
    assert actual == pytest.approx(
        [sum(map(log_ratio, ngrams(t))) / len(ngrams(t)) for t in raw]
    )


def test_held_out_documents_passing_base_rules_match_labels(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    verdicts = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, str(data_dir)).collect()
    }
    confusion_matrix = Counter(
        (label, verdicts[doc_id].kept)
        for doc_id, label in read_rows(data_dir, "labels", "doc_id", "quality")
        if is_held_out(doc_id) and not verdicts[doc_id].base_failed
    )
    assert confusion_matrix.keys() == {(0, False), (1, True)}


def test_positive_training_documents_count_once_despite_extra_labels(spark, tmp_path):
    rows = [(i, generate_text(i, 60)) for i in range(60)]
    labels = [(i, int(i % 7 > 0), 0) for i in range(400_000)]
    result_df = queries.quality_verdicts(
        spark, write_corpus(tmp_path, rows, labels + labels[:10])
    )

    trusted = [(i, text) for i, text in rows if i % 7 and not is_held_out(i)]
    docs = documents(spark, rows)
    expected_df = apply_quality_rules(
        docs, fit_likelihood_ratio(docs, documents(spark, trusted))
    )
    ratios = [
        dict(collect_sorted_rows(df, "doc_id", "log_ratio"))
        for df in (result_df, expected_df)
    ]
    assert ratios[0] == pytest.approx(ratios[1])


def test_empty_corpus(spark, tmp_path):
    assert queries.quality_verdicts(spark, write_corpus(tmp_path, [])).collect() == []
