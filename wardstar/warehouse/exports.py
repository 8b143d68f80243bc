"""Export the star schema as a denormalized table for dashboards, or as upload files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.dates import format_short_date
from wardstar.functions.measures import zero_if_null, stay_days, total
from wardstar.operators.numbering import number_rows
from wardstar.schemas import AMOUNT, FACTS
from wardstar.sources.csv_files import LINES_PER_BATCH, write_batches
from wardstar.sources.filesystem import FileSystem
from wardstar.sources.tables import Star
from wardstar.warehouse.facts import with_members

REPORTING_TABLE = "admissions_report"


def build_reporting_rows(star: Star) -> DataFrame:
    """Denormalize the facts by joining their dimension attributes."""
    return with_members(star[FACTS], star).select(
        "admission_id",
        F.year("admission_date").alias("admission_year"),
        "admission_date",
        "discharge_date",
        stay_days().alias("length_of_stay"),
        "age_at_admission",
        "admission_type",
        "medical_condition",
        "billing_amount",
        "patient_name",
        "gender",
        "blood_type",
        "doctor_name",
        "hospital_name",
        "hospital_latitude",
        "hospital_longitude",
        "insurance_provider",
    )


def publish_report(star: Star, output_dir: str) -> DataFrame:
    """Overwrite the plain Parquet table `REPORTING_TABLE` in `output_dir` and read it back.

    The table is partitioned by `admission_year`, so any reader can prune partitions by year.
    """
    report = build_reporting_rows(star)
    path = f"{output_dir}/{REPORTING_TABLE}"
    with FileSystem(report.sparkSession, output_dir).replacing(path) as temp_path:
        report.write.partitionBy("admission_year").parquet(temp_path)
    return (
        report.sparkSession.read.schema(report.schema)
        .parquet(path)
        .select(*report.columns)
    )


def export_batches(
    star: Star, path: str, lines_per_batch: int = LINES_PER_BATCH
) -> None:
    """Write the facts, in id order, as numbered CSV files in the upload format."""
    facts = star[FACTS]
    line_numbers = number_rows(facts.select(FACTS.id), [FACTS.id], "line_no")
    lines = (
        with_members(facts, star)
        .join(line_numbers, FACTS.id)
        .withColumns(
            {
                "batch_no": F.expr(f"(line_no - 1) div {lines_per_batch:d} + 1"),
                "age": F.col("age_at_admission"),
                "doctor": F.col("doctor_name"),
                "hospital": F.col("hospital_name"),
                "date_of_admission": format_short_date("admission_date"),
                "discharge_date": format_short_date("discharge_date"),
            }
        )
    )
    sorted_lines = lines.repartition("batch_no").sortWithinPartitions(
        "batch_no", "line_no"
    )
    write_batches(sorted_lines, path, "batch_no")


def batch_totals(exported_lines: DataFrame) -> DataFrame:
    """Compute control totals per exported batch, so the receiver can reconcile the transfer."""
    return exported_lines.groupBy("batch_no").agg(
        F.count("*").alias("line_count"),
        total(F.col("billing_amount").cast(AMOUNT)).alias("total_billing"),
        F.count_if(F.isnull("discharge_date")).alias("no_discharge"),
        F.count_distinct("hospital").alias("hospitals"),
        F.sum(zero_if_null(F.length("medication"))).alias("medication_chars"),
    )
