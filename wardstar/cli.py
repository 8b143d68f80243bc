"""Load hospital admission uploads into a star schema, maintain it and report on it."""

import argparse
import inspect
import os
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.feed.archive import ARCHIVED, archive_uploads
from wardstar.folders import read_feed, read_star
from wardstar.jobs import discover_jobs
from wardstar.plans import lenient, strict
from wardstar.plans.screening import LOADED
from wardstar.quality.repair import repair
from wardstar.schemas import WAREHOUSE_TABLES
from wardstar.session import start_session
from wardstar.sources.csv_files import without_globbing, write_batches
from wardstar.sources.jdbc import Database
from wardstar.streaming.uploads import load_arrivals, watch_folder
from wardstar.synthetic.generator import (
    generate_admission_lines,
    generate_hospital_catalogue,
    generate_places,
)
from wardstar.warehouse import exports
from wardstar.warehouse.census import count_table_rows
from wardstar.warehouse.publishing import publish_star
from wardstar.warehouse.retraction import retract_batch
from wardstar.warehouse.tables import Warehouse, create_warehouse

EXIT_UPLOAD_REJECTED = 3
_MAX_DISPLAY_ROWS = 50

# Read database credentials from environment variables to keep them off the command line.
_CREDENTIAL_ENV_VARS = {"user": "WARDSTAR_DB_USER", "password": "WARDSTAR_DB_PASSWORD"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command is _list_jobs:
        return _list_jobs()
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    spark = SparkSession.getActiveSession() or start_session(spark_conf)
    return args.command(spark, args) or 0


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create missing warehouse tables, or recreate all tables with --reset."""
    count_table_rows(create_warehouse(spark, args.warehouse, args.reset)).show()


def _load(spark: SparkSession, args: Namespace) -> int:
    """Load a CSV file, a directory of part files, or a glob of either, atomically per upload."""
    return _report_outcomes(
        strict.load_uploads(spark, args.uploads, args.warehouse), args
    )


def _load_backlog(spark: SparkSession, args: Namespace) -> int:
    """Load all uploads in a directory, atomically per upload."""
    upload_glob = f"{without_globbing(args.folder)}/*"
    return _report_outcomes(
        strict.load_uploads(spark, upload_glob, args.warehouse), args
    )


def _archive(spark: SparkSession, args: Namespace) -> int:
    """Archive raw lines from CSV uploads in a data directory for analysis or lenient loading."""
    return _report_outcomes(archive_uploads(spark, args.uploads, args.data_dir), args)


def _load_feed(spark: SparkSession, args: Namespace) -> int | None:
    """Load raw lines from a data directory. With --lenient, quarantine invalid rows."""
    lines = read_feed(spark, args.data_dir)
    if args.lenient:
        return _output_result(lenient.load_leniently(lines, args.warehouse), args)
    return _report_outcomes(strict.load_feed(lines, args.warehouse), args)


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Load new uploads from a directory. With --every, poll it continuously."""
    if args.every is None:
        load_arrivals(spark, args.inbox, args.warehouse)
    else:
        watch_folder(spark, args.inbox, args.warehouse, args.every)


def _retract(spark: SparkSession, args: Namespace) -> None:
    """Roll back a loaded batch, keeping records that also appear in other batches."""
    was_loaded = retract_batch(spark, args.warehouse, args.batch_id)
    print(
        f"batch {args.batch_id}:", "retracted" if was_loaded else "not in the warehouse"
    )


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Remove duplicate keys and orphaned foreign keys from a warehouse."""
    repair(Warehouse(spark, args.warehouse)).show()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each table into one directory and list the unused directories."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.compact()
    for unused_dir in warehouse.store.unused_folders():
        print(unused_dir)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the denormalized reporting table used by dashboards."""
    exports.publish_report(read_star(spark, args.warehouse), args.folder)


def _publish_star(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the staging and star schema tables in a Parquet directory or at a JDBC URL."""
    destination = args.destination
    if destination.startswith("jdbc:"):
        credentials = {
            key: os.environ[name]
            for key, name in _CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        destination = Database(destination, credentials)
    publish_star(spark, args.warehouse, destination)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the star schema as numbered CSV uploads."""
    exports.export_batches(read_star(spark, args.warehouse), args.folder)


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Generate synthetic CSV uploads."""
    hospitals = generate_hospital_catalogue(generate_places(spark), args.seed)
    lines = generate_admission_lines(hospitals, args.lines, args.seed)
    write_batches(lines, args.folder, "batch_no")


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a report, check or model on a warehouse or a directory of Parquet tables."""
    _output_result(discover_jobs()[args.job](spark, args.data_dir), args)


def _show(spark: SparkSession, args: Namespace) -> None:
    """Show a stored table, such as a dimension, a quarantine table or `upload_outcomes`."""
    warehouse = Warehouse(spark, args.folder)
    table_spec = {table.name: table for table in WAREHOUSE_TABLES}.get(args.table)
    _output_result(
        warehouse.read(table_spec) if table_spec else warehouse.store.read(args.table),
        args,
    )


def _list_jobs() -> int:
    """List the jobs available to `run`."""
    for name, job in discover_jobs().items():
        print(f"{name:32}{_docstring_summary(job)}")
    return 0


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _report_outcomes(outcomes: DataFrame, args: Namespace) -> int:
    _output_result(outcomes, args)
    rejected_uploads = outcomes.filter(~F.col("status").isin(LOADED, ARCHIVED))
    return 0 if rejected_uploads.isEmpty() else EXIT_UPLOAD_REJECTED


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardstar", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *arg_names: str, output: bool = False
    ):
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
        )
        subparser.set_defaults(command=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name)
        if output:
            subparser.add_argument(
                "--output", help="write the whole result to this new Parquet folder"
            )
        return subparser

    add_command("init", _init, "warehouse").add_argument("--reset", action="store_true")
    add_command("load", _load, "uploads", "warehouse", output=True)
    add_command("load-backlog", _load_backlog, "folder", "warehouse", output=True)
    add_command("archive", _archive, "uploads", "data_dir", output=True)
    load_feed_parser = add_command(
        "load-feed", _load_feed, "data_dir", "warehouse", output=True
    )
    load_feed_parser.add_argument("--lenient", action="store_true")
    watch_parser = add_command("watch", _watch, "inbox", "warehouse")
    watch_parser.add_argument(
        "--every", type=float, metavar="SECONDS", help="the pause between looks"
    )
    add_command("retract", _retract, "warehouse").add_argument("batch_id", type=int)
    add_command("repair", _repair, "warehouse")
    add_command("compact", _compact, "warehouse")
    add_command("publish", _publish, "warehouse", "folder")
    add_command("publish-star", _publish_star, "warehouse", "destination")
    add_command("export", _export, "warehouse", "folder")
    generate_parser = add_command("generate", _generate, "folder")
    generate_parser.add_argument("--lines", type=int, default=25_000)
    generate_parser.add_argument("--seed", type=int, default=0)
    run_parser = add_command("run", _run, output=True)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    add_command("show", _show, "folder", "table", output=True)
    add_command("jobs", _list_jobs)
    return parser
