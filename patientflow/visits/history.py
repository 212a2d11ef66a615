"""New and repeat visits. A visit is a repeat if its patient had any booking on an earlier day."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patientflow.functions.dates import day_of, month_of
from patientflow.operators.hot_keys import salted_lookup
from patientflow.operators.joins import filter_not_null, lookup
from patientflow.rules import DEFAULT_TODAY, is_booked, is_visit, report_period
from patientflow.sources.schemas import APPOINTMENTS
from patientflow.sources.tables import Source, read_table

# Status labels used in the visit report.
NEW_VISIT, OLD_VISIT = "NEW OPD", "OLD OPD"


def get_dated_visits(appointments: DataFrame) -> DataFrame:
    """Return visits with a non-null patient and date, renaming ``_id`` to ``appointment_id`` and adding ``opd_date``."""
    return _get_dated_appointments(appointments.filter(is_visit()))


def get_first_bookings(appointments: DataFrame) -> DataFrame:
    """Return one row per booked patient, with ``has_booking`` and ``first_booked_day`` (null if no booking is dated).

    Comparing against this date detects an earlier booking without a self-join.
    Pass unfiltered appointments: earlier bookings count regardless of status, age or sponsorship.
    """
    return (
        filter_not_null(appointments, "patient_id")
        .filter(is_booked())
        .groupBy("patient_id")
        .agg(F.min(day_of("appointment_date")).alias("first_booked_day"))
        .withColumn("has_booking", F.lit(True))
    )


def is_repeat_visit() -> Column:
    """Check whether the patient had a booking on an earlier day. Requires a join with ``get_first_bookings``."""
    return F.col("first_booked_day") < F.col("opd_date")


def visit_status(is_repeat: Column) -> Column:
    return F.when(is_repeat, OLD_VISIT).otherwise(NEW_VISIT)


def visit_new_or_old(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each booked appointment as a new or repeat visit and add the previous visit date.

    The window runs over a patient's distinct days rather than appointments, which limits skew from a shared walk-in ID.
    """
    booked = _get_dated_appointments(
        read_table(spark, source, APPOINTMENTS).filter(is_booked())
    )
    booked = booked.select("appointment_id", "patient_id", "opd_date")
    patient_window = Window.partitionBy("patient_id").orderBy("opd_date")
    visit_days = (
        booked.select("patient_id", "opd_date")
        .distinct()
        .withColumn("previous_day", F.lag("opd_date").over(patient_window))
        .withColumn("day_number", F.row_number().over(patient_window).cast("bigint"))
    )
    numbered = lookup(booked, visit_days, ["patient_id", "opd_date"])
    return numbered.withColumn(
        "opd_status", visit_status(F.col("previous_day").isNotNull())
    )


def monthly_visit_summary(
    spark: SparkSession, source: Source, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Count new and repeat visits per hospital and month, with the month-over-month change."""
    appointments = read_table(spark, source, APPOINTMENTS)
    period = report_period(today)
    visits = get_dated_visits(appointments).filter(period.has_time("appointment_date"))
    hospital_window = Window.partitionBy("hosp_name").orderBy("month")
    is_consecutive_month = F.lag("month").over(hospital_window) == F.add_months(
        "month", -1
    )
    previous_month_visits = F.when(
        is_consecutive_month, F.lag("visits").over(hospital_window)
    ).otherwise(0)
    return (
        salted_lookup(visits, get_first_bookings(appointments), "patient_id")
        .groupBy(month_of("opd_date").alias("month"), "hosp_name")
        .agg(
            F.count("*").alias("visits"),
            F.count_if(~is_repeat_visit()).alias("new_visits"),
            F.count_if(is_repeat_visit()).alias("old_visits"),
            F.count_distinct("patient_id").alias("patients"),
        )
        .withColumn(
            "visits_change",
            F.when(
                F.col("month") > period.first, F.col("visits") - previous_month_visits
            ),
        )
    )


def _get_dated_appointments(appointments: DataFrame) -> DataFrame:
    return (
        filter_not_null(appointments, "patient_id", "appointment_date")
        .withColumnRenamed("_id", "appointment_id")
        .withColumn("opd_date", day_of("appointment_date"))
    )
