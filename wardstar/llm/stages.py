"""Run corpus pipeline stages with checkpoints, so a failed run resumes at the stage that failed."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardstar.llm.corpus import read_documents
from wardstar.sources.filesystem import FileSystem
from wardstar.sources.scratch import scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
"""Takes a session, the current documents and the data directory; returns the next stage's input."""

_INPUT_TABLES = ("documents", "labels", "benchmark")
_INPUTS_FILE = "_inputs.json"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Run the stages in order and return their results by name.

    Each result is written to `output_dir/<name>` and read back as the next stage's input. That
    directory appears only once the stage completes, and stages with existing output are skipped,
    so calling this again resumes an interrupted run. Scratch data is deleted after each stage.

    Raises ValueError if the path, size or modification time of the input tables has changed since
    `output_dir` was initialised. Code and config changes are not detected and need a new directory.
    """
    fs = FileSystem(spark, output_dir)
    manifest = _describe_inputs(spark, data_dir)
    manifest_path = f"{output_dir}/{_INPUTS_FILE}"
    if not fs.exists(manifest_path):
        if any(fs.exists(f"{output_dir}/{name}") for name, _ in stages):
            raise ValueError(
                f"{output_dir} holds results of unknown inputs; choose a new folder"
            )
        fs.create_text(manifest_path, manifest)
    elif fs.read_text(manifest_path) != manifest:
        raise ValueError(
            f"{output_dir} was begun with other inputs; choose a new folder"
        )

    results = {}
    docs = read_documents(spark, data_dir)
    for name, stage in stages:
        stage_dir = f"{output_dir}/{name}"
        if not fs.exists(stage_dir):
            with scratch_scope(spark), fs.replacing(stage_dir) as temp_dir:
                stage(spark, docs, data_dir).write.parquet(temp_dir)
        docs = results[name] = spark.read.parquet(stage_dir)
    return results


def _describe_inputs(spark: SparkSession, data_dir: str) -> str:
    fs = FileSystem(spark, data_dir)
    paths = (fs.absolute(f"{data_dir}/{table}.parquet") for table in _INPUT_TABLES)
    metadata = {
        path: {
            "bytes": fs.total_bytes(path),
            "modified": fs.entry(path).modified_millis,
        }
        for path in filter(fs.exists, paths)
    }
    return json.dumps(metadata, indent=2)
