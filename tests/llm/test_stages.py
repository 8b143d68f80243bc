"""An interrupted run resumes after its last completed stage, and only with unchanged inputs."""

import pytest
from pyspark.errors import PySparkException

from tests.llm.documents import write_corpus
from tests.support import collect_sorted_values
from wardstar.llm.stages import run_stages
from wardstar.sources.filesystem import FileSystem
from wardstar.sources.scratch import materialize

ROWS = [(doc_id, "text") for doc_id in range(12)]


def make_filter_stage(condition: str):
    return lambda spark, docs, data_dir: docs.filter(condition)


def not_to_be_run(spark, docs, data_dir):
    pytest.fail("this stage must not run")


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    return write_corpus(tmp_path, ROWS), str(tmp_path / "output")


def test_failed_stage_leaves_no_output_and_retry_skips_completed_stages(
    spark, folders, tmp_path
):
    failing = make_filter_stage("assert_true(doc_id < 10, 'made-up failure') IS NULL")
    with pytest.raises(PySparkException, match="made-up failure"):
        run_stages(
            spark,
            [("even", make_filter_stage("doc_id % 2 = 0")), ("high", failing)],
            *folders
        )
    assert not (tmp_path / "output/high").exists()

    stages = [("even", not_to_be_run), ("high", make_filter_stage("doc_id > 5"))]
    assert collect_sorted_values(
        run_stages(spark, stages, *folders)["high"], "doc_id"
    ) == [6, 8, 10]


def test_resume_fails_when_inputs_change(spark, folders, tmp_path):
    run_stages(spark, [("all", make_filter_stage("true"))], *folders)
    write_corpus(tmp_path, ROWS[:3])
    with pytest.raises(ValueError, match="other inputs"):
        run_stages(spark, [("all", not_to_be_run)], *folders)


def test_rejects_existing_output_directory_with_unknown_inputs(
    spark, folders, tmp_path
):
    (tmp_path / "output/all").mkdir(parents=True)
    with pytest.raises(ValueError, match="unknown inputs"):
        run_stages(spark, [("all", not_to_be_run)], *folders)


def test_scratch_files_are_deleted_after_stage(spark, folders):
    scratch_files = []

    def materialize_stage(spark, docs, data_dir):
        materialized_df = materialize(docs, "copy")
        scratch_files.extend(materialized_df.inputFiles())
        return materialized_df

    assert run_stages(spark, [("all", materialize_stage)], *folders)[
        "all"
    ].count() == len(ROWS)
    assert scratch_files and not any(
        map(FileSystem(spark, scratch_files[0]).exists, scratch_files)
    )
