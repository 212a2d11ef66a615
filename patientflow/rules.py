"""Business rules shared across jobs, expressed as predicates on source table columns.

RPP is a paid care plan and OPD an outpatient visit. CSR and NVF are two kinds of sponsored care.
All predicates are null-safe: a null input evaluates to false unless documented otherwise.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from patientflow.functions.dates import Period, start_of_next_day, rolling_months
from patientflow.functions.text import is_non_empty, starts_or_ends_with

# Library calls never read the system clock, so results are reproducible. The CLI passes the current date.
DEFAULT_TODAY = date(2025, 6, 15)

# Clinic reporting policy: lookback periods and the renewal grace period.
REPORT_MONTHS = 12
PLAN_HISTORY_MONTHS = 24
GRACE_DAYS = 45

# Codes and marker values used in the clinic database.
VISIT_STATUSES = (1, 5)
CARE_ROLES = ("Psychologist", "Psychiatrist", "Counsellor")
TEST_NAME_MARKER = "test"
SPONSORED_LEAD_SOURCE = "CSR"
NVF_REMARK = "nvf"


def report_period(today: date) -> Period:
    return rolling_months(today, REPORT_MONTHS)


def plan_history_period(today: date) -> Period:
    return rolling_months(today, PLAN_HISTORY_MONTHS)


def is_entered_by(cutoff_date: date) -> Column:
    """Check whether the row was created on or before ``cutoff_date``. A null ``date_created`` evaluates to true."""
    return F.col("date_created").isNull() | (
        F.col("date_created") < start_of_next_day(cutoff_date)
    )


def is_booked() -> Column:
    """Check whether the appointment has a time slot."""
    return is_non_empty(F.col("appointment_time_slot"))


def has_visit_status() -> Column:
    status = F.col("appointment_status")
    return status.isNotNull() & status.isin(*VISIT_STATUSES)


def is_visit() -> Column:
    """Check whether the appointment is booked and its status indicates that it took place."""
    return is_booked() & has_visit_status()


def is_attended() -> Column:
    return F.col("is_absent").eqNullSafe(False)


def is_missed() -> Column:
    return F.col("is_absent").eqNullSafe(True)


def has_real_name() -> Column:
    """Check that the registration is not a test record. Also rejects real names such as 'Latest'."""
    name = F.col("patient_name")
    return name.isNotNull() & ~starts_or_ends_with(name, TEST_NAME_MARKER)


def is_outside_nvf() -> Column:
    return F.col("is_nvf_facility").eqNullSafe(False)


def is_nvf_plan() -> Column:
    return F.lower("remark").eqNullSafe(NVF_REMARK)


def is_visit_report_eligible() -> Column:
    """Check whether the registered patient is eligible for the visit report."""
    return has_real_name() & is_outside_nvf()


def is_plan_report_eligible() -> Column:
    """Check whether the registered patient is eligible for plan reports and call lists."""
    lead_source = F.col("lead_source")
    return (
        has_real_name()
        & lead_source.isNotNull()
        & (lead_source != SPONSORED_LEAD_SOURCE)
    )


def is_enrolment_report_eligible(has_paid_plan: Column) -> Column:
    """Check that a plan-report-eligible patient is outside NVF, had NVF support revoked, or has paid for a plan."""
    is_paying = (
        is_outside_nvf()
        | F.col("is_nvf_support_revoked").eqNullSafe(True)
        | has_paid_plan.eqNullSafe(True)
    )
    return is_plan_report_eligible() & is_paying
