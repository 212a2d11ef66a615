"""Care teams: the psychologist, psychiatrist and counsellor assigned to each patient's plans."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.dates import descending_time_key
from patientflow.operators.joins import filter_not_null, lookup
from patientflow.operators.runs import collapse_runs
from patientflow.rules import CARE_ROLES, DEFAULT_TODAY, is_booked
from patientflow.sources.schemas import APPOINTMENTS, ASSIGNMENTS, PLANS
from patientflow.sources.tables import Source, read_table, read_tables
from patientflow.workspace import materialize

ROLE = "assigned_to_role_name"
NAME = "assigned_to_name"
TEAM_COLUMNS = {role: f"{role.lower()}_name" for role in CARE_ROLES}


def get_care_teams(assignments: DataFrame, plan_refs: DataFrame) -> DataFrame:
    """Return one row per patient with the latest assignee for each role across their plans in ``plan_refs``.

    The plan report passes the appointments as ``plan_refs``.
    """
    patient_plans = (
        filter_not_null(plan_refs, "patient_id", "patient_rpp_id")
        .select("patient_id", "patient_rpp_id")
        .distinct()
    )
    return (
        lookup(
            patient_plans,
            _get_role_holders_by_plan(assignments),
            "patient_rpp_id",
            "inner",
        )
        .groupBy("patient_id")
        .agg(*_build_team_aggregates())
    )


def get_care_teams_and_bookings(
    assignments: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Return each patient's care team and ``has_booking`` (true or null) in one pass over the appointments."""
    patient_plans = filter_not_null(appointments, "patient_id").groupBy(
        "patient_id", "patient_rpp_id"
    )
    patient_plans = patient_plans.agg(
        F.max(F.when(is_booked(), True)).alias("has_booking")
    )
    with_assignees = lookup(
        patient_plans, _get_role_holders_by_plan(assignments), "patient_rpp_id"
    )
    return with_assignees.groupBy("patient_id").agg(
        *_build_team_aggregates(), F.max("has_booking").alias("has_booking")
    )


def care_team_by_patient(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per patient with their latest psychologist, psychiatrist and counsellor."""
    return get_care_teams(*read_tables(spark, source, ASSIGNMENTS, APPOINTMENTS))


def care_team_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of the assignee for each plan and role.

    Reassigning the same person extends their period. Ties on assignment time go to the name that sorts first.
    """
    assignments = filter_not_null(
        read_table(spark, source, ASSIGNMENTS), "patient_rpp_id", NAME, "date_created"
    )
    assignments = assignments.filter(F.col(ROLE).isin(*CARE_ROLES))
    deduplicated = assignments.groupBy("patient_rpp_id", ROLE, "date_created").agg(
        F.min(NAME).alias(NAME)
    )
    return collapse_runs(
        deduplicated,
        ["patient_rpp_id", ROLE],
        ["date_created"],
        NAME,
        sized_by=assignments,
    ).select(
        "patient_rpp_id",
        ROLE,
        F.col("run_no").alias("period_no"),
        NAME,
        F.col("first_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
    )


def clinician_caseload(
    spark: SparkSession, source: Source, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Count each clinician's active plans and patients, and compute their share of the role's plans."""
    plans, assignments = read_tables(spark, source, PLANS, ASSIGNMENTS)
    active_plans = filter_not_null(plans, "patient_id").filter(
        (F.col("enrollment_date") <= today) & (F.col("due_date") >= today)
    )
    plan_counts = active_plans.groupBy("patient_id", "patient_rpp_id").count()
    caseloads = materialize(
        lookup(
            plan_counts,
            _get_role_holders_by_plan(assignments),
            "patient_rpp_id",
            "inner",
        )
        .unpivot(["patient_id", "count"], list(CARE_ROLES), ROLE, "holder")
        .filter(F.col("holder").isNotNull())
        .groupBy(ROLE, F.col("holder")[NAME].alias(NAME))
        .agg(
            F.sum("count").alias("plans"),
            F.count_distinct("patient_id").alias("patients"),
        )
    )
    role_totals = caseloads.groupBy(ROLE).agg(F.sum("plans").alias("role_plans"))
    # Safe to broadcast: there is one row for each of the three roles, regardless of input size.
    return (
        lookup(caseloads, F.broadcast(role_totals), ROLE)
        .withColumn("role_share", F.col("plans") / F.col("role_plans"))
        .drop("role_plans")
    )


def _build_team_aggregates() -> list[Column]:
    return [F.min(role)[NAME].alias(column) for role, column in TEAM_COLUMNS.items()]


def _get_role_holders_by_plan(assignments: DataFrame) -> DataFrame:
    """Return one row per plan number, with a column per role holding its top-ranked assignment, or null.

    Assignments are ranked by date descending (nulls first), then by name ascending (nulls last).
    """
    sort_key = F.struct(
        descending_time_key("date_created").alias("age"),
        F.col(NAME).isNull().alias("nameless"),
        NAME,
    )
    return (
        filter_not_null(assignments, "patient_rpp_id")
        .filter(F.col(ROLE).isin(*CARE_ROLES))
        .groupBy("patient_rpp_id")
        .agg(
            *(
                F.min(F.when(F.col(ROLE) == role, sort_key)).alias(role)
                for role in CARE_ROLES
            )
        )
    )
