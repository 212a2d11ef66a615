"""One summary row per patient."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.dates import day_of, start_of_next_day
from patientflow.functions.numbers import sum_finite
from patientflow.operators.joins import left_join_all
from patientflow.operators.rows import union_by_name
from patientflow.rules import DEFAULT_TODAY, is_attended, is_missed, is_visit
from patientflow.sources.schemas import (
    APPOINTMENTS,
    FEEDBACK,
    PLANS,
    PRESCRIPTIONS,
    REGISTRATIONS,
    SESSIONS,
)
from patientflow.sources.tables import Source, read_tables


def patient_overview(
    spark: SparkSession, source: Source, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Summarize each registered patient's visits, plans, sessions, feedback and plan recommendations as of today.

    The five tables are unioned as events and aggregated once, which avoids join fan-out.
    Visits, enrolments and attended sessions count as activity.
    """
    registrations, appointments, plans, sessions, feedback, prescriptions = read_tables(
        spark,
        source,
        REGISTRATIONS,
        APPOINTMENTS,
        PLANS,
        SESSIONS,
        FEEDBACK,
        PRESCRIPTIONS,
    )
    tomorrow = start_of_next_day(today)
    true_lit = F.lit(True)
    visits = appointments.filter(is_visit() & (F.col("appointment_date") < tomorrow))
    enrolments = plans.filter(F.col("enrollment_date") <= today)
    events = union_by_name(
        [
            _select_events(
                visits, visit=true_lit, active_on=day_of("appointment_date")
            ),
            _select_events(
                enrolments,
                plan=true_lit,
                amount=F.col("amount"),
                active_on=F.col("enrollment_date"),
            ),
            _select_events(
                sessions.filter(F.col("session_date") < tomorrow),
                attended=is_attended(),
                missed=is_missed(),
                active_on=F.when(is_attended(), day_of("session_date")),
            ),
            _select_events(
                feedback.filter(F.col("feedback_date") < tomorrow), call=true_lit
            ),
            _select_events(prescriptions.filter("suggest_rpp"), advice=true_lit),
        ]
    )
    totals = events.groupBy("patient_id").agg(
        F.count_if("visit").alias("visits"),
        F.count_if("plan").alias("plans"),
        sum_finite(F.col("amount")).alias("plan_amount"),
        F.count_if("attended").alias("sessions_attended"),
        F.count_if("missed").alias("sessions_missed"),
        F.count_if("call").alias("feedback_calls"),
        F.bool_or("advice").alias("plan_advised"),
        F.min("active_on").alias("first_activity"),
        F.max("active_on").alias("last_activity"),
    )
    return (
        left_join_all(registrations.select("patient_id"), totals, on="patient_id")
        .fillna(0)
        .fillna(False)
    )


def _select_events(df: DataFrame, **columns: Column) -> DataFrame:
    return df.select(
        "patient_id", *(column.alias(name) for name, column in columns.items())
    )
