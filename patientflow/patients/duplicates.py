"""Detect duplicate patient registrations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.contacts import phone_key, plain_name
from patientflow.operators.joins import flag_listed, filter_not_null, lookup
from patientflow.operators.ordered import in_order, running_count
from patientflow.operators.rows import union_by_name
from patientflow.operators.similar_text import (
    MAX_EDIT_DISTANCE,
    SimilarityMatches,
    find_similar_texts,
)
from patientflow.sources.schemas import REGISTRATIONS
from patientflow.sources.tables import Source, read_table
from patientflow.workspace import materialize


def duplicate_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Find patients who match an earlier registration exactly on phone and approximately on name.

    ``duplicate_of`` is the earlier patient with the smallest edit distance, with ties going to the earliest.
    Matching is not transitive.

    Patients are never compared pairwise. Those with the same phone and name are grouped into one *spelling*,
    identified by its lowest patient id, and only spellings are compared.
    """
    contacts = read_table(spark, source, REGISTRATIONS).select(
        "patient_id",
        phone_key(F.col("mobile_number")).alias("phone"),
        plain_name(F.col("patient_name")).alias("name"),
    )
    contacts = filter_not_null(materialize(contacts), "phone", "name")
    spellings = contacts.groupBy("phone", "name").agg(
        F.struct(F.min("patient_id").alias("id"), F.count("*").alias("patients")).alias(
            "spelling"
        )
    )
    matches = find_similar_texts(spellings, "phone", "name", "spelling")
    patients = lookup(contacts, spellings, ["phone", "name"]).select(
        "patient_id", F.col("spelling.id").alias("spelling"), "spelling.patients"
    )
    candidates = materialize(
        lookup(patients, _find_nearest_spellings(matches), "spelling").filter(
            "patients > 1 OR nearest IS NOT NULL"
        )
    )

    def match_if_earlier(match_id: Column, distance: int) -> Column:
        match = F.struct(
            match_id.alias("duplicate_of"), F.lit(distance).alias("name_edits")
        )
        return F.when(match_id < F.col("patient_id"), match)

    ids_by_distance = [
        F.col("spelling"),
        *(F.col("nearest")[n] for n in range(MAX_EDIT_DISTANCE)),
    ]
    best_match = F.coalesce(
        *(
            match_if_earlier(match_id, distance)
            for distance, match_id in enumerate(ids_by_distance)
        )
    )
    return (
        filter_not_null(candidates.withColumn("best", best_match), "best")
        .select("patient_id", "best.*")
        .join(_count_earlier_matches(candidates, matches), "patient_id")
    )


def _find_nearest_spellings(matches: SimilarityMatches) -> DataFrame:
    """Return ``nearest`` for each matched spelling: the earliest spelling ids within one edit and within two."""
    earliest_ids = [
        F.min(F.when(F.col("edits") <= distance, F.col("near.id")))
        for distance in range(1, MAX_EDIT_DISTANCE + 1)
    ]
    endpoints = matches.nearby.withColumn(
        "spelling", F.explode(F.array("key.id", "near.id"))
    )
    return endpoints.groupBy("spelling").agg(F.array(*earliest_ids).alias("nearest"))


def _count_earlier_matches(
    patients: DataFrame, matches: SimilarityMatches
) -> DataFrame:
    """For each patient, count the lower ids with the same or a similar spelling, using running counts ordered by id.

    Each block (``crowd``) is a window partition, in which patients who have it as their primary block count all
    preceding rows. Each spelling is also a partition (``host``). For each explicit pair, patients with the less
    frequent spelling are replicated into the other spelling's partition, so a very frequent name never fans out.
    """
    patients = patients.select("patient_id", "spelling")
    blocks = matches.crowds.selectExpr(
        "key.id AS spelling", "crowd", "true AS is_own", "is_home AS counts_own"
    )
    spelling_rows = flag_listed(patients, blocks, "spelling", "has_home")
    spelling_rows = spelling_rows.selectExpr(
        "patient_id", "spelling AS host", "true AS is_own", "NOT has_home AS counts_own"
    )

    def build_edge(src: str, dst: str) -> Column:
        field_map = {
            "spelling": f"{src}.id",
            "host": f"{dst}.id",
            "counts_own": f"{src}_counts",
            "is_counted": f"{dst}_counts",
        }
        return F.struct(
            *(F.col(column).alias(name) for name, column in field_map.items())
        )

    forward_edge = F.when(
        F.col("one.patients") <= F.col("other.patients"), build_edge("one", "other")
    )
    edges = matches.pairs.select(
        forward_edge.otherwise(build_edge("other", "one")).alias("visit")
    ).select("visit.*")
    member_rows = union_by_name([spelling_rows, patients.join(blocks, "spelling")])
    running_counts = {
        "own": running_count(F.col("is_own")),
        "guests": running_count(F.col("is_counted")),
    }
    window_rows = union_by_name([member_rows, patients.join(edges, "spelling")])
    window_rows = in_order(
        window_rows,
        ["crowd", "host"],
        ["patient_id"],
        running_counts,
        sized_by=member_rows,
    )
    preceding_members = F.when(F.col("is_own"), F.col("own") - 1).otherwise(
        F.col("own")
    )
    preceding_replicas = F.when(F.col("is_own"), F.col("guests")).otherwise(0)
    match_count = (
        F.when(F.col("counts_own"), preceding_members).otherwise(0) + preceding_replicas
    )
    return window_rows.groupBy("patient_id").agg(
        F.sum(match_count).alias("earlier_matches")
    )
