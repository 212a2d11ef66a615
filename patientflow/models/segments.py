"""Cluster patients into segments by care usage."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.operators.joins import left_join_all
from patientflow.rules import is_attended, is_missed, is_visit
from patientflow.sources.schemas import APPOINTMENTS, PLANS, REGISTRATIONS, SESSIONS
from patientflow.sources.tables import Source, read_tables
from patientflow.workspace import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
)

FEATURE_COLUMNS = ("visits", "plans", "attended", "missed")
# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = range(4)
MAX_ITERATIONS = 10_000
TOLERANCE = 0.005


def patient_segments(
    spark: SparkSession, source: Source, *, segments: int = 5
) -> DataFrame:
    """Segment patients with k-means on their counts of visits, plans, and attended and missed sessions.

    Counts are log-transformed and standardized so that a few very active patients don't dominate.
    Segment 0 has the lowest care usage. The model is trained on distinct feature vectors weighted by patient
    count, which keeps the training set small regardless of the number of patients.
    """
    registrations, appointments, plans, sessions = read_tables(
        spark, source, REGISTRATIONS, APPOINTMENTS, PLANS, SESSIONS
    )
    patients = materialize(
        left_join_all(
            registrations.select("patient_id"),
            appointments.filter(is_visit())
            .groupBy("patient_id")
            .agg(F.count("*").alias("visits")),
            plans.groupBy("patient_id").agg(F.count("*").alias("plans")),
            sessions.groupBy("patient_id").agg(
                F.count_if(is_attended()).alias("attended"),
                F.count_if(is_missed()).alias("missed"),
            ),
            on="patient_id",
        ).fillna(0)
    )
    features = _standardize_features(patients)
    points = (
        patients.groupBy(*FEATURE_COLUMNS)
        .count()
        .orderBy(*FEATURE_COLUMNS)
        .withColumn("features", features)
    )
    points, (point_count,) = materialize_with_metrics(points, F.count("*"))
    segments = min(segments, point_count)
    if segments < 2:
        return patients.withColumn("segment", F.lit(0))

    def fit_model(seed: int) -> KMeansModel:
        candidate = KMeans(
            k=segments,
            seed=seed,
            weightCol="count",
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        ).fit(points)
        if candidate.summary.numIter >= MAX_ITERATIONS:
            raise RuntimeError(
                f"The segments were still moving after {MAX_ITERATIONS} iterations."
            )
        return candidate

    best_model = min(
        run_concurrently(spark, fit_model, SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    usage_scores = [float(centroid.sum()) for centroid in best_model.clusterCenters()]
    clusters_by_usage = sorted(range(len(usage_scores)), key=usage_scores.__getitem__)
    segment = (
        F.array_position(F.lit(clusters_by_usage), F.col("prediction")) - 1
    ).cast("int")
    predictions = best_model.transform(patients.withColumn("features", features))
    return predictions.select("patient_id", *FEATURE_COLUMNS, segment.alias("segment"))


def _standardize_features(patients: DataFrame) -> Column:
    """Return a vector of ln(1 + count) features, each scaled to mean 0 and variance 1. Constant features become 0."""
    moments = patients.agg(
        *(
            F.struct(F.avg(F.log1p(name)), F.stddev_pop(F.log1p(name)))
            for name in FEATURE_COLUMNS
        )
    ).first()
    scaled = [
        (F.log1p(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, moments, strict=True)
    ]
    return array_to_vector(F.array(*scaled))
