"""Late-arriving data and volume audits, used to check daily completeness and when monthly figures are final."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patientflow.functions.dates import Period, day_of, month_of
from patientflow.operators.intervals import day_sequence
from patientflow.operators.rows import create_local_df, union_by_name
from patientflow.rules import DEFAULT_TODAY, is_entered_by, report_period
from patientflow.sources.schemas import (
    APPOINTMENTS,
    CLINIC_TABLES,
    FEEDBACK,
    PLANS,
    SESSIONS,
)
from patientflow.sources.tables import Source, read_table

# Event time column of each table that can have late-arriving rows.
EVENT_TIMES = {
    PLANS: "enrollment_date",
    APPOINTMENTS: "appointment_date",
    SESSIONS: "session_date",
    FEEDBACK: "feedback_date",
}
# Must be odd so that the median is one of the observed counts.
BASELINE_WEEKS = 9
# Scales a median absolute deviation to the standard deviation of normally distributed counts.
MAD_TO_SIGMA = 1.4826


def late_entry_profile(
    spark: SparkSession, source: Source, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Report the number and lateness of rows entered after month end, per table and month.

    ``late_share`` is the fraction of the month's rows that a report run on its last day would have missed.
    """
    period = report_period(today)
    events = union_by_name(
        read_table(spark, source, table)
        .filter(is_entered_by(today) & period.has_time(time_col))
        .select(
            F.lit(table.name).alias("table_name"),
            month_of(time_col).alias("month"),
            "date_created",
        )
        for table, time_col in EVENT_TIMES.items()
    )
    days_late = F.datediff(day_of("date_created"), F.last_day("month"))
    return events.groupBy("table_name", "month").agg(
        F.count("*").alias("row_count"),
        F.count_if(days_late > 0).alias("after_month_end"),
        F.count_if(days_late > 7).alias("after_a_week"),
        F.count_if(days_late > 30).alias("after_30_days"),
        F.max(F.when(days_late > 0, days_late)).alias("most_days_late"),
        (F.count_if(days_late > 0) / F.count("*")).alias("late_share"),
    )


def daily_entry_volume(
    spark: SparkSession,
    source: Source,
    *,
    today: date = DEFAULT_TODAY,
    unusual_score: float = 4.0
) -> DataFrame:
    """Compare each table's past daily entry counts with a baseline to detect outages and duplicate loads.

    ``usual_rows`` is the median for the same weekday over the previous nine weeks. ``score`` is a robust z-score
    against that baseline, with the standard deviation floored at that of a Poisson count.
    """
    output_period = Period(report_period(today).first, today - timedelta(days=1))
    scan_period = Period(
        output_period.first - timedelta(weeks=BASELINE_WEEKS), output_period.last
    )
    tables = [table for table in CLINIC_TABLES if "date_created" in table.schema.names]
    entries = (
        read_table(spark, source, table)
        .filter(scan_period.has_time("date_created"))
        .select(
            F.lit(table.name).alias("table_name"),
            day_of("date_created").alias("entry_day"),
            "date_created",
        )
        for table in tables
    )
    table_names = create_local_df(
        spark, [(table.name,) for table in tables], "table_name string"
    )
    date_spine = table_names.withColumn(
        "entry_day", F.explode(day_sequence(scan_period))
    )
    weekday_window = Window.partitionBy("table_name", F.weekday("entry_day")).orderBy(
        "entry_day"
    )
    baseline = F.col("usual_rows")
    mad = _median(F.transform("earlier", lambda count: F.abs(count - baseline)))
    robust_stddev = F.greatest(mad * MAD_TO_SIGMA, F.sqrt(baseline), F.lit(1))
    return (
        union_by_name([*entries, date_spine])
        .groupBy("table_name", "entry_day")
        .agg(F.count("date_created").alias("row_count"))
        .withColumn(
            "earlier",
            F.collect_list("row_count").over(
                weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
            ),
        )
        .filter(output_period.has_day("entry_day"))
        .withColumn("usual_rows", _median(F.col("earlier")))
        .withColumn("score", (F.col("row_count") - baseline) / robust_stddev)
        .withColumn("is_unusual", F.abs("score") > unusual_score)
        .drop("earlier")
    )


def _median(weekly_values: Column) -> Column:
    return F.get(F.sort_array(weekly_values), BASELINE_WEEKS // 2)
