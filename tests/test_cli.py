"""End-to-end CLI tests, from synthetic uploads to a report."""

import re

import pytest

from tests.support import cells, csv_text, collect_sorted_rows, collect_sorted_values
from wardstar.cli import EXIT_UPLOAD_REJECTED, main
from wardstar.folders import read_table
from wardstar.jobs import discover_jobs
from wardstar.schemas import FACTS


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_generate_load_compact_and_report(spark, tmp_path, warehouse_path, capsys):
    inbox = tmp_path / "inbox"
    report = tmp_path / "report"
    assert run("generate", inbox, "--lines", 6_000) == 0
    (inbox / "notes.csv").write_text("not,an,upload\n")
    assert run("load", inbox / "*", warehouse_path) == EXIT_UPLOAD_REJECTED
    assert "missing_column" in capsys.readouterr().out

    assert run("compact", warehouse_path) == 0
    assert "fact_admissions" in capsys.readouterr().out
    assert run("run", "hospital_revenue", warehouse_path, "--output", report) == 0
    admissions = collect_sorted_values(spark.read.parquet(str(report)), "admissions")
    assert (len(admissions), sum(admissions)) == (32, 6_000)


def test_export_round_trip_preserves_admissions(spark, tmp_path):
    archive, export, source, target = (
        tmp_path / name for name in ("archive", "out", "one", "other")
    )
    lines = [
        cells(),
        cells(hospital='The "Old",\nWard', billing_amount="7"),
        cells(age="old"),
    ]
    (tmp_path / "ward.csv").write_text(csv_text(lines))
    for command in [
        ("init", source),
        ("archive", tmp_path / "ward.csv", archive),
        ("load-feed", archive, source, "--lenient"),
        ("export", source, export),
        ("load-backlog", export, target),
    ]:
        assert run(*command) == 0
    facts, reloaded = (
        collect_sorted_rows(read_table(spark, str(path), FACTS))
        for path in (source, target)
    )
    assert len(facts) == 2 and facts == reloaded


def test_watch_does_not_reingest_retracted_upload(spark, tmp_path, capsys):
    inbox = tmp_path / "in [1]"
    warehouse = tmp_path / "warehouse"
    inbox.mkdir()
    (inbox / "ward.csv").write_text(csv_text([cells()]))
    for _ in range(2):
        assert run("watch", inbox, warehouse) == run("retract", warehouse, 1) == 0
    assert (
        capsys.readouterr().out == "batch 1: retracted\nbatch 1: not in the warehouse\n"
    )
    assert read_table(spark, str(warehouse), FACTS).isEmpty()


def test_lists_all_jobs_with_descriptions(capsys):
    assert run("jobs") == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == discover_jobs().keys()


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        run("run", "no_such_job", "anywhere")
