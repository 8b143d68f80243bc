"""Test that each pipeline stage drops the expected documents and retains the clean ones."""

import pytest

import corpus_pipeline
from tests.llm.documents import documents, edge_case_rows, generate_text, write_corpus
from tests.support import collect_sorted_rows, collect_sorted_values
from wardstar.sources.scratch import materialize

FOOTER = "ba de fi go hu"
BENCHMARK_ITEM = generate_text(900, 30)
MIRRORED_TEXT = f"{generate_text(901, 60)}\n{generate_text(902, 60)}"

CLEAN_DOCS = [
    (i, f"{generate_text(i, 80)}\n{FOOTER}", f"site {i % 5}") for i in range(100)
]
SPAM_DOCS = [
    (i, " $$$ ".join(generate_text(i, 40).split()), "spam") for i in range(100, 130)
]
INJECTED_DOCS = [
    *((i, MIRRORED_TEXT, f"site {i}") for i in (200, 201, 202)),
    (210, generate_text(903, 80), "site 1"),
    (211, generate_text(903, 80).capitalize() + " ", "site 2"),
    (
        220,
        f"{generate_text(904, 500)} {BENCHMARK_ITEM} {generate_text(905, 500)}",
        "site 1",
    ),
]
LABEL_ROWS = [(i, int(i < 100), 0) for i in range(125)]


@pytest.fixture
def folder(tmp_path) -> str:
    return write_corpus(
        tmp_path,
        CLEAN_DOCS + SPAM_DOCS + INJECTED_DOCS,
        LABEL_ROWS,
        [(1, BENCHMARK_ITEM)],
    )


def test_each_stage_produces_expected_output(spark, folder):
    rows = [
        *CLEAN_DOCS,
        *SPAM_DOCS,
        *INJECTED_DOCS,
        CLEAN_DOCS[7],
        *edge_case_rows(1_000),
    ]
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    schema = docs.schema.simpleString()

    def collect_non_edge_case_ids(df) -> set[int]:
        return set(collect_sorted_values(df.filter("doc_id < 1000"), "doc_id"))

    dropped_ids = []
    *filter_stages, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    for name, stage in filter_stages:
        input_docs = docs
        docs = materialize(stage(spark, docs, folder), name)
        assert docs.schema.simpleString() == schema
        dropped_ids.append(
            collect_non_edge_case_ids(input_docs) - collect_non_edge_case_ids(docs)
        )
    assert dropped_ids == [set(range(100, 130)), {201, 202}, {211}, {220}]

    texts = [CLEAN_DOCS[0][1], *(generate_text(i, 80) for i in range(1, 100))]
    actual = collect_sorted_rows(
        docs.filter("doc_id < 100"), "doc_id", "text", "n_chars"
    )
    assert actual == [(i, text, len(text)) for i, text in enumerate(texts)]
    first_chunks = pack(spark, docs, folder).filter("piece = 0")
    assert collect_sorted_values(first_chunks, "doc_id") == collect_sorted_values(
        docs, "doc_id"
    )


def test_end_to_end_run_packs_retained_documents(spark, folder):
    chunks = corpus_pipeline.run(spark, folder)
    assert collect_sorted_values(chunks, "doc_id") == [*range(100), 200, 210]
    assert chunks.filter("length(ids) != 4 * length").isEmpty()


def test_cli_writes_stage_outputs_and_prints_row_counts(
    spark, folder, tmp_path, capsys
):
    corpus_pipeline.main([folder, str(tmp_path / "output")])
    counts = dict(line.split()[:2] for line in capsys.readouterr().out.splitlines())
    assert list(counts.values()) == ["106", "104", "103", "102", "102"]
    assert all((tmp_path / "output" / name / "_SUCCESS").exists() for name in counts)


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
