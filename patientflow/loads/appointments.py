"""Cast raw appointments to the reporting schema and store them partitioned by month."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.dates import day_of, month_of
from patientflow.functions.numbers import parse_bigint
from patientflow.operators.rows import union_by_name
from patientflow.rules import is_booked
from patientflow.sinks.tables import SlicedTable, StoredTable
from patientflow.sources.schemas import APPOINTMENTS
from patientflow.sources.tables import Source, read_table, require_columns
from patientflow.workspace import resolve_target_folder


class MalformedNumberError(ValueError):
    """Raised when a strict load cannot parse a value as an integer."""


def appointment_typed_load(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write typed appointments partitioned by month, quarantine rows that would break reports, and return both.

    Quarantined rows keep their raw values. With ``strict``, a malformed staff id fails the load before
    anything is written. Each run overwrites both tables, so the load is idempotent.
    """
    require_columns(spark, source, APPOINTMENTS)
    appointments = read_table(spark, source, APPOINTMENTS).withColumnRenamed(
        "_id", "appointment_id"
    )
    if strict and (
        bad_row := appointments.filter(_has_malformed_staff_id())
        .select("appointment_id", "assigned_to")
        .first()
    ):
        raise MalformedNumberError(
            f"Appointment {bad_row.appointment_id} is assigned to {bad_row.assigned_to!r}."
        )

    folder = resolve_target_folder(spark, target)
    valid_table = SlicedTable(spark, f"{folder}/appointments", "opd_month")
    quarantine_table = StoredTable(spark, f"{folder}/rejected_appointments")
    reason = (
        F.when(F.col("patient_id").isNull(), "no_patient")
        .when(F.col("appointment_date").isNull(), "no_date")
        .when(_has_malformed_staff_id(), "bad_assigned_to")
    )
    quarantine_table.replace(
        appointments.filter(reason.isNotNull()).withColumn("reject_reason", reason)
    )
    valid_table.replace(
        _with_typed_columns(appointments.filter(reason.isNull())).withColumn(
            "opd_month", month_of("opd_date")
        )
    )
    return union_by_name(
        [valid_table.read(), _with_typed_columns(quarantine_table.read())]
    ).select(
        "appointment_id",
        "patient_id",
        "opd_date",
        "assigned_to",
        "booked",
        "reject_reason",
    )


def _has_malformed_staff_id() -> Column:
    return (
        F.col("assigned_to").isNotNull() & parse_bigint(F.col("assigned_to")).isNull()
    )


def _with_typed_columns(appointments: DataFrame) -> DataFrame:
    return appointments.withColumns(
        {
            "opd_date": day_of("appointment_date"),
            "assigned_to": parse_bigint(F.col("assigned_to")),
            "booked": is_booked(),
        }
    )
