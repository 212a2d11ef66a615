"""Declared schemas of the source tables. All columns are nullable except each table's own id."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


@dataclass(frozen=True)
class Table:
    """A source table definition. ``split_by`` is the id or timestamp column used to partition JDBC reads."""

    name: str
    split_by: str
    schema: StructType

    def only(self, *columns: str) -> "Table":
        """Return a copy of the definition with only the given columns."""
        return replace(self, schema=StructType([self.schema[name] for name in columns]))

    def without(self, *columns: str) -> "Table":
        return self.only(*(name for name in self.schema.names if name not in columns))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df`` and cast them to the declared types."""
        return df.select(
            *(
                df[field.name].cast(field.dataType).alias(field.name)
                for field in self.schema
            )
        )


def _define_table(name: str, split_by: str, /, **columns: DataType) -> Table:
    return Table(
        name,
        split_by,
        StructType([StructField(column, dtype) for column, dtype in columns.items()]),
    )


REGISTRATIONS = _define_table(
    "patient_registration",
    "patient_id",
    patient_id=BIGINT,
    patient_name=TEXT,
    gender_name=TEXT,
    mobile_number=TEXT,
    lead_source=TEXT,
    marketing_person_name=TEXT,
    is_nvf_facility=FLAG,
    is_nvf_support_revoked=FLAG,
    amount=DOUBLE,
    date_created=TIME,
)
PLANS = _define_table(
    "patient_rpp_registration",
    "_id",
    _id=BIGINT,
    patient_id=BIGINT,
    patient_rpp_id=BIGINT,
    enrollment_date=DATE,
    due_date=DATE,
    package_name=TEXT,
    amount=DOUBLE,
    hosp_id=BIGINT,
    hosp_name=TEXT,
    assigned_to=BIGINT,
    counsellor_user_id=BIGINT,
    patient_ref_id=BIGINT,
    remark=TEXT,
    date_created=TIME,
)
APPOINTMENTS = _define_table(
    "patient_appointment",
    "appointment_date",
    _id=TEXT,
    patient_id=BIGINT,
    patient_rpp_id=BIGINT,
    appointment_date=TIME,
    appointment_time_slot=TEXT,
    appointment_status=INT,
    hosp_name=TEXT,
    assigned_to=TEXT,
    assigned_to_role_name=TEXT,
    date_created=TIME,
)
ASSIGNMENTS = _define_table(
    "patient_rpp_assignment",
    "date_created",
    patient_rpp_id=BIGINT,
    assigned_to_role_name=TEXT,
    assigned_to_name=TEXT,
    date_created=TIME,
)
CSR_TERMS = _define_table(
    "patient_csr_terms",
    "patientid",
    patientid=BIGINT,
    rppobjectid=BIGINT,
    appointmentobjectid=TEXT,
)
PRESCRIPTIONS = _define_table(
    "patient_prescription",
    "prescription_id",
    prescription_id=BIGINT,
    patient_id=BIGINT,
    suggest_rpp=FLAG,
    date_created=TIME,
)
DIAGNOSES = _define_table(
    "patient_provision_diagnosis_treatment",
    "patient_id",
    patient_id=BIGINT,
    diagnosis_name=TEXT,
    assessment_name=TEXT,
)
SESSIONS = _define_table(
    "patient_session",
    "session_date",
    patient_id=BIGINT,
    session_date=TIME,
    is_absent=FLAG,
    created_by_user_id=BIGINT,
    date_created=TIME,
)
FEEDBACK = _define_table(
    "patient_feedback",
    "feedback_date",
    patient_id=BIGINT,
    hosp_name=TEXT,
    feedback_date=TIME,
    is_absent=FLAG,
    updated_by_user_id=TEXT,
    date_created=TIME,
)
CLINIC_TABLES = (
    REGISTRATIONS,
    PLANS,
    APPOINTMENTS,
    ASSIGNMENTS,
    CSR_TERMS,
    PRESCRIPTIONS,
    DIAGNOSES,
    SESSIONS,
    FEEDBACK,
)
# Each table's foreign key to the patient registration table.
PATIENT_COLUMNS = {
    **dict.fromkeys(
        (PLANS, APPOINTMENTS, PRESCRIPTIONS, DIAGNOSES, SESSIONS, FEEDBACK),
        "patient_id",
    ),
    CSR_TERMS: "patientid",
}
# CDC feed with one row per appointment version. Deletes need no appointment fields other than the id.
APPOINTMENT_CHANGES = _define_table(
    "appointment_changes",
    "version",
    **{field.name: field.dataType for field in APPOINTMENTS.schema},
    version=BIGINT,
    is_deleted=FLAG,
)

# The Leads tab and its header, in column order. The CRM's lead objects use the same names as keys.
LEADS_TAB = "Leads"
LEAD_HEADER = (
    "lead_id",
    "lead_name",
    "lead_phone",
    "lead_email",
    "lead_source",
    "lead_stage",
    "treatment",
    "lead_created_at",
    "nextcallback_at",
    "comments",
    "last_updated",
)
LEAD_DETAILS = LEAD_HEADER[1:]
LEAD_TIMES = ("lead_created_at", "nextcallback_at", "last_updated")

LEAD_SHEET = _define_table(
    "lead_sheet", "row_no", row_no=BIGINT, **dict.fromkeys(LEAD_HEADER, TEXT)
)
LEAD_RESPONSES = _define_table(
    "lead_responses",
    "request_id",
    request_id=BIGINT,
    crawl_id=BIGINT,
    fetched_at=TIME,
    stage_id=INT,
    from_date=DATE,
    to_date=DATE,
    page_limit=INT,
    page_offset=INT,
    http_status=INT,
    body=TEXT,
)
