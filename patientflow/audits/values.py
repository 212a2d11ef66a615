"""Audits for values that the reports cannot display unchanged or that give a plan a misleading status."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patientflow.functions.numbers import (
    INTEGER_PATTERN,
    finite,
    parse_bigint,
    round_to_bigint,
)
from patientflow.operators.rows import union_by_name
from patientflow.plans.lifecycle import get_dated_plans, with_lifecycle
from patientflow.sources.schemas import (
    APPOINTMENTS,
    FEEDBACK,
    PLANS,
    REGISTRATIONS,
    TEXT,
    Table,
)
from patientflow.sources.tables import Source, read_table

# Non-integer source columns that the reports cast to integers.
INTEGER_COLUMNS = (
    (REGISTRATIONS, "mobile_number"),
    (REGISTRATIONS, "amount"),
    (PLANS, "amount"),
    (APPOINTMENTS, "assigned_to"),
    (FEEDBACK, "updated_by_user_id"),
)


def number_conversion_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the outcomes of the reports' integer casts of phone numbers, staff ids and amounts.

    A successful cast is 'exact' or 'altered' (rounded, or stripped of spaces, sign or leading zeros).
    A cast that leaves an empty cell is 'missing', 'not_a_number' or 'too_large'.
    """

    def classify_column(table: Table, column: str) -> DataFrame:
        classify_cast = (
            _classify_text_cast
            if table.schema[column].dataType == TEXT
            else _classify_amount_cast
        )
        return read_table(spark, source, table).select(
            F.lit(table.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            classify_cast(F.col(column)).alias("outcome"),
        )

    column_window = Window.partitionBy("table_name", "column_name")
    return (
        union_by_name(
            classify_column(table, column) for table, column in INTEGER_COLUMNS
        )
        .groupBy("table_name", "column_name", "outcome")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "share", F.col("row_count") / F.sum("row_count").over(column_window)
        )
    )


def plan_record_faults(
    spark: SparkSession, source: Source, *, longest_plan_days: int = 1_096
) -> DataFrame:
    """List the plans that staff should correct, with one row per failed validation check.

    Invalid plans are excluded from the plan report or cause the next plan to be misclassified as a renewal or revival.
    """
    plans = read_table(spark, source, PLANS)
    enrollment_date = F.col("enrollment_date")
    due_date = F.col("due_date")
    checks = {
        "no_patient": F.col("patient_id").isNull(),
        "no_enrollment_date": enrollment_date.isNull(),
        "no_due_date": due_date.isNull(),
        "ends_before_start": due_date < enrollment_date,
        "too_long": F.datediff(due_date, enrollment_date) > longest_plan_days,
        "no_amount": finite(F.col("amount")).isNull(),
        "negative_amount": finite(F.col("amount")) < 0,
        "same_day_as_previous": enrollment_date == F.col("previous.enrollment_date"),
        "ends_before_previous": due_date < F.col("previous.due_date"),
    }
    incomplete_plans = plans.filter(
        checks["no_patient"] | checks["no_enrollment_date"]
    ).withColumnRenamed("_id", "plan_id")
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return union_by_name(
        [with_lifecycle(get_dated_plans(plans, "hosp_id", "amount")), incomplete_plans]
    ).select(
        "plan_id",
        "patient_id",
        "hosp_id",
        enrollment_date,
        due_date,
        F.explode(failed_checks).alias("fault"),
    )


def _classify_text_cast(text: Column) -> Column:
    return (
        F.when(text.isNull() | (F.trim(text) == ""), "missing")
        .when(parse_bigint(text).cast("string") == text, "exact")
        .when(parse_bigint(text).isNotNull(), "altered")
        .when(text.rlike(INTEGER_PATTERN), "too_large")
        .otherwise("not_a_number")
    )


def _classify_amount_cast(amount: Column) -> Column:
    return (
        F.when(amount.isNull(), "missing")
        .when(round_to_bigint(amount) == amount, "exact")
        .when(round_to_bigint(amount).isNotNull(), "altered")
        .when(F.isnan(amount), "not_a_number")
        .otherwise("too_large")
    )
