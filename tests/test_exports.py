"""Round-trip tests: exported data reads back unchanged from its destination."""

import csv

import duckdb
import pytest

from tests.support import physical_plan, collect_sorted_values
from wardstar.cli import main
from wardstar.folders import read_star, read_table
from wardstar.schemas import FACTS, STAGING
from wardstar.warehouse import exports, publishing
from wardstar.warehouse.tables import create_warehouse


def test_publish_report_overwrites_output_and_partitions_by_year(
    spark, odd_tables, tmp_path
):
    star = read_star(spark, odd_tables)
    exports.publish_report(star, str(tmp_path))
    recent_df = star[FACTS].filter("year(admission_date) >= 2023")
    assert (
        exports.publish_report({**star, FACTS: recent_df}, str(tmp_path)).count()
        == recent_df.count()
    )

    report_df = spark.read.parquet(str(tmp_path / exports.REPORTING_TABLE))
    assert collect_sorted_values(report_df, FACTS.id) == collect_sorted_values(
        recent_df, FACTS.id
    )
    assert (
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count()
        == recent_df.count()
    )
    plan = physical_plan(report_df.filter("admission_year = 2024"))
    assert "PartitionFilters: [isnotnull(admission_year" in plan


def fail():
    raise OSError("made-up outage")


def test_external_reader_sees_last_complete_star_snapshot(spark, odd_tables, tmp_path):
    def get_row_counts():
        patterns = (
            f"{tmp_path}/out/star/{table.name}.parquet/*.parquet"
            for table in (STAGING, FACTS)
        )
        return [len(duckdb.read_parquet(pattern).fetchall()) for pattern in patterns]

    publishing.publish_star(spark, odd_tables, f"{tmp_path}/out")
    empty_warehouse_path = create_warehouse(spark, f"{tmp_path}/empty").path
    with pytest.raises(OSError, match="outage"):
        publishing.publish_star(
            spark, empty_warehouse_path, f"{tmp_path}/out", before_facts=fail
        )
    assert get_row_counts() == [
        read_table(spark, odd_tables, table).count() for table in (STAGING, FACTS)
    ]
    publishing.publish_star(spark, empty_warehouse_path, f"{tmp_path}/out")
    assert get_row_counts() == [0, 0]
