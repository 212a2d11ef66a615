"""Predict which leads will convert to patients."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.contacts import normalize_name
from patientflow.functions.dates import day_of, parse_typed_time, start_of_day
from patientflow.leads.matching import leads_with_phone_key, patients_with_phone_key
from patientflow.models.scoring import score_cases
from patientflow.operators.joins import flag_listed, filter_not_null
from patientflow.rules import DEFAULT_TODAY
from patientflow.sources.schemas import LEAD_SHEET, REGISTRATIONS
from patientflow.sources.tables import Source, read_tables


def lead_conversion_scoring(
    spark: SparkSession,
    source: Source,
    *,
    today: date = DEFAULT_TODAY,
    since: date | None = None
) -> DataFrame:
    """Predict the conversion probability of leads created from ``since`` onwards (by default, this year).

    The model is trained on older leads, using only features available at lead creation: source, treatment and time.
    """
    lead_sheet, registrations = read_tables(spark, source, LEAD_SHEET, REGISTRATIONS)
    leads = filter_not_null(
        leads_with_phone_key(lead_sheet, "lead_source", "treatment", "lead_created_at"),
        "phone_key",
    )
    labelled_leads = flag_listed(
        leads, patients_with_phone_key(registrations), "phone_key", "converted"
    )
    features = {
        "source": normalize_name(F.col("lead_source")),
        "treatment": normalize_name(F.col("treatment")),
        "weekend": (F.weekday(day_of("created")) >= 5).cast("double"),
    }
    is_before_cutoff = F.col("created") < start_of_day(since or date(today.year, 1, 1))
    return score_cases(
        labelled_leads.withColumn(
            "created", parse_typed_time(F.col("lead_created_at"))
        ),
        "converted",
        features,
        learn_from=is_before_cutoff,
        score=~is_before_cutoff,
    ).select("lead_id", "converted", "score")
