"""Identity resolution: link leads and patients into households and individuals by phone and email address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.contacts import email_key, phone_key
from patientflow.leads.sheet import get_current_leads
from patientflow.operators.components import find_component_roots
from patientflow.operators.joins import filter_not_null, lookup
from patientflow.operators.rows import union_by_name
from patientflow.sources.schemas import LEAD_SHEET, REGISTRATIONS
from patientflow.sources.tables import Source, read_tables
from patientflow.workspace import materialize

LEAD_PREFIX, PATIENT_PREFIX = "L:", "P:"


def contact_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster leads and patients into connected components by shared phone numbers and email addresses.

    The cluster id is its minimum record id. Records are never linked directly: the graph's nodes are phone
    numbers, with an edge only where one email address appears with two numbers, which is rare.
    """
    sheet, registrations = read_tables(spark, source, LEAD_SHEET, REGISTRATIONS)
    leads = get_current_leads(sheet, "lead_phone", "lead_email").select(
        F.concat(F.lit(LEAD_PREFIX), "lead_id").alias("record_id"),
        phone_key(F.col("lead_phone")).alias("phone"),
        email_key(F.col("lead_email")).alias("email"),
    )
    email_phones = (
        filter_not_null(leads, "email", "phone")
        .groupBy("email")
        .agg(F.min("phone").alias("email_phone"))
    )
    leads = materialize(lookup(leads, email_phones, "email"))
    patients = registrations.select(
        F.concat(F.lit(PATIENT_PREFIX), "patient_id").alias("record_id"),
        phone_key(F.col("mobile_number")).alias("phone"),
    )
    # Node ids cannot collide: phones are digits, emails are lowercase with '@', record ids have an uppercase prefix.
    records = union_by_name([leads, patients]).select(
        "record_id",
        F.coalesce("phone", "email_phone", "email", "record_id").alias("node"),
    )
    roots = find_component_roots(
        filter_not_null(leads, "phone", "email_phone"), "phone", "email_phone"
    )
    cluster = F.coalesce("root", "node").alias("cluster")
    members = materialize(lookup(records, roots, "node").select("record_id", cluster))
    clusters = members.groupBy("cluster").agg(
        F.min("record_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.count_if(F.col("record_id").startswith(PATIENT_PREFIX)).alias(
            "cluster_patients"
        ),
    )
    return lookup(members, clusters, "cluster").drop("cluster")
