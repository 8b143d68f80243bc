"""Time series reports. Each fact has two date roles: admission and discharge."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.dates import month_start
from wardstar.functions.measures import safe_divide, total, total_or_zero
from wardstar.schemas import TOTAL


def build_calendar(facts: DataFrame) -> DataFrame:
    """Build a date dimension covering every day from the earliest to the latest fact date."""
    dates = ("admission_date", "discharge_date")
    span = facts.agg(
        F.sequence(F.min(F.least(*dates)), F.max(F.greatest(*dates))).alias("days")
    )
    day = F.col("calendar_date")
    return span.select(F.explode("days").alias("calendar_date")).select(
        day,
        F.year(day).alias("year_no"),
        F.quarter(day).alias("quarter_no"),
        F.month(day).alias("month_no"),
        F.day(day).alias("day_no"),
        month_start(day).alias("month_start"),
        (F.weekday(day) + 1).alias("weekday_no"),
    )


def billing_by_period(facts: DataFrame) -> DataFrame:
    """Aggregate admissions and billing per date role and day, with month, quarter and year rollups."""
    daily = (
        _unpivot_date_roles(facts, "billing_amount")
        .groupBy("date_role", "day")
        .agg(
            F.count("*").alias("admissions"),
            F.count("billing_amount").alias("billed_admissions"),
            total("billing_amount").alias("total_billing"),
        )
    )
    starts = {"day": F.col("day")} | {
        g: F.trunc("day", g) for g in ("month", "quarter", "year")
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    )
    return (
        daily.select("*", F.inline(F.array(*periods)))
        .groupBy("date_role", "grain", "period_start")
        .agg(
            F.sum("admissions").alias("admissions"),
            F.sum("billed_admissions").alias("billed_admissions"),
            total("total_billing").alias("total_billing"),
        )
    )


def billing_trends(facts: DataFrame) -> DataFrame:
    """Return gap-filled monthly billing per hospital, with year-to-date and prior-period values."""
    monthly = (
        _unpivot_date_roles(facts, "hospital_id", "billing_amount")
        .groupBy("date_role", "hospital_id", month_start("day").alias("billed_month"))
        .agg(total_or_zero("billing_amount").alias("billed"))
    )
    series_window = Window.partitionBy("date_role", "hospital_id")
    gap_end = F.add_months(
        F.lead("billed_month").over(series_window.orderBy("billed_month")), -1
    )
    months = F.sequence("billed_month", "last_month", F.expr("INTERVAL 1 MONTH"))
    billing = F.when(
        F.col("month_start") == F.col("billed_month"), F.col("billed")
    ).otherwise(0)
    gap_filled = (
        monthly.withColumn("last_month", F.coalesce(gap_end, "billed_month"))
        .withColumn("month_start", F.explode(months))
        .select("date_role", "hospital_id", "month_start", billing.alias("billing"))
    )

    month_window = series_window.orderBy("month_start")
    ytd_window = Window.partitionBy("date_role", "hospital_id", F.year("month_start"))
    ytd_window = ytd_window.orderBy("month_start")
    return gap_filled.withColumns(
        {
            "ytd_billing": F.sum("billing").over(ytd_window).cast(TOTAL),
            "prior_month_billing": F.lag("billing").over(month_window),
            "prior_year_billing": F.lag("billing", 12).over(month_window),
        }
    ).withColumn(
        "yoy_ratio", safe_divide(F.col("billing"), F.col("prior_year_billing"))
    )


def patient_flow(facts: DataFrame) -> DataFrame:
    """Return admissions, discharges and the cumulative net change per hospital and month."""
    cumulative_window = Window.partitionBy("hospital_id").orderBy("month_start")
    return (
        _unpivot_date_roles(facts, "hospital_id")
        .groupBy("hospital_id", month_start("day").alias("month_start"))
        .agg(
            F.count_if(F.col("date_role") == "admission").alias("admissions"),
            F.count_if(F.col("date_role") == "discharge").alias("discharges"),
        )
        .withColumn("net_change", F.col("admissions") - F.col("discharges"))
        .withColumn("running_net", F.sum("net_change").over(cumulative_window))
    )


def _unpivot_date_roles(facts: DataFrame, *id_columns: Column | str) -> DataFrame:
    """Unpivot each fact into one row per `date_role` with a non-null `day`, in a single scan."""
    roles = [F.col(f"{role}_date").alias(role) for role in ("admission", "discharge")]
    return facts.unpivot(list(id_columns), roles, "date_role", "day").filter(
        F.isnotnull("day")
    )
