"""De-identified extract of plans and diagnoses for analysis outside the clinic."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.operators.joins import lookup, left_join_all
from patientflow.operators.rows import union_by_name
from patientflow.patients.diagnoses import get_display_diagnoses
from patientflow.plans.lifecycle import get_recent_plans, with_lifecycle
from patientflow.rules import DEFAULT_TODAY
from patientflow.sinks.tables import StoredTable
from patientflow.sources.schemas import DIAGNOSES, PLANS, REGISTRATIONS
from patientflow.sources.tables import Source, read_tables, require_columns
from patientflow.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_target_folder,
)

log = logging.getLogger(__name__)

# Each level's date granularity, and whether it retains hospital and gender.
GENERALIZATION_LEVELS = (
    ("month", True),
    ("quarter", True),
    ("year", True),
    ("year", False),
)
GROUP_COLUMNS = ["period_start", "hosp_id", "gender_name"]
FACT_COLUMNS = ("package_name", "plan_status", "diagnosis_name")


def deidentified_plan_extract(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    today: date = DEFAULT_TODAY,
    least_patients: int = 5,
) -> DataFrame:
    """Write 24 months of plans without names, phones or ids, in groups of at least ``least_patients`` patients.

    To reach k-anonymity on ``GROUP_COLUMNS``, undersized groups are generalized to quarter, then year, and finally
    have hospital and gender suppressed. Any remaining plans are withheld and their count is logged.
    """
    require_columns(spark, source, PLANS, REGISTRATIONS, DIAGNOSES)
    plans, registrations, diagnoses = read_tables(
        spark, source, PLANS, REGISTRATIONS, DIAGNOSES
    )
    patients = left_join_all(
        registrations.select("patient_id", "gender_name"),
        get_display_diagnoses(diagnoses),
        on="patient_id",
    )
    pending = lookup(
        with_lifecycle(get_recent_plans(plans, today, "hosp_id", "package_name")),
        patients,
        "patient_id",
        "inner",
    )
    pending = materialize(
        pending.withColumnRenamed("enrollment_date", "period_start").select(
            "patient_id", *GROUP_COLUMNS, *FACT_COLUMNS
        )
    )
    meets_min_size = F.col("group_patients") >= least_patients
    released_dfs = []
    for level, (granularity, is_detailed) in enumerate(GENERALIZATION_LEVELS, 1):
        masked_columns = {
            name: F.when(F.lit(is_detailed), F.col(name)) for name in GROUP_COLUMNS[1:]
        }
        pending = pending.withColumns(
            {"period_start": F.trunc("period_start", granularity), **masked_columns}
        )
        group_sizes = pending.groupBy(*GROUP_COLUMNS).agg(
            F.count_distinct("patient_id").alias("group_patients")
        )
        candidates = lookup(pending, group_sizes, GROUP_COLUMNS, match_nulls=True)
        candidates, (withheld_count,) = materialize_with_metrics(
            candidates, F.count_if(~meets_min_size), as_table=True
        )
        released_dfs.append(
            candidates.filter(meets_min_size).withColumn("level", F.lit(level))
        )
        pending = candidates.filter(~meets_min_size).drop("group_patients")

    extract = union_by_name(released_dfs)
    final_sizes = extract.groupBy("level", *GROUP_COLUMNS).agg(
        F.count_distinct("patient_id").alias("group_patients")
    )
    if not final_sizes.filter(~meets_min_size).isEmpty():
        raise RuntimeError(
            f"A group has fewer than {least_patients} patients; nothing was stored."
        )
    table = StoredTable(
        spark,
        f"{resolve_target_folder(spark, target)}/deidentified_plans",
        ["level", *GROUP_COLUMNS, *FACT_COLUMNS],
    )
    table.replace(
        extract.select("level", *GROUP_COLUMNS, "group_patients", *FACT_COLUMNS).hint(
            "rebalance", "level", *GROUP_COLUMNS
        )
    )
    log.info("%d plans are withheld.", withheld_count)
    return table.read()
