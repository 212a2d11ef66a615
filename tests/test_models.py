"""Tests that models score the expected rows, perform well on held-out data and do not leak future data."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from patientflow.models.absences import session_absence_prediction
from patientflow.models.forecast import visit_volume_forecast
from patientflow.models.segments import FEATURE_COLUMNS, patient_segments
from patientflow.sources.schemas import APPOINTMENTS, PLANS, REGISTRATIONS, SESSIONS
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, collect_sorted_rows


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_absence_scores_do_not_leak_same_day_or_future_labels(spark, source):
    def compute_scores(flipped: bool) -> list[float]:
        sessions = generate_edge_case_tables(seed=1)[SESSIONS] + [
            {
                "patient_id": 1,
                "session_date": datetime(2025, 4, day, hour),
                "is_absent": flipped,
            }
            for day in (10, 11)
            for hour in (9, 15)
        ]
        scored_df = session_absence_prediction(
            spark, source({SESSIONS: sessions})
        ).where("session_date < '2025-04-11'")
        return [row[-1] for row in collect_sorted_rows(scored_df)]

    assert compute_scores(flipped=True) == pytest.approx(
        compute_scores(flipped=False), abs=1e-6
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_tables):
    forecast_df = visit_volume_forecast(spark, sample_tables)
    assert_matches_sql(forecast_df.drop("forecast"), sample_tables, "forecast_days")
    daily_pdf = forecast_df.toPandas()
    assert ((daily_pdf.forecast - daily_pdf.actual) ** 2).sum() < (
        (daily_pdf.baseline - daily_pdf.actual) ** 2
    ).sum()


def test_forecast_does_not_leak_holdout_data(spark, awkward, source):
    appointments = generate_edge_case_tables(seed=1)[APPOINTMENTS]
    train_rows = [
        row
        for row in appointments
        if row["appointment_date"] and row["appointment_date"] < datetime(2025, 5, 19)
    ]
    forecast_df = visit_volume_forecast(spark, awkward)
    assert_matches_sql(forecast_df.drop("forecast"), awkward, "forecast_days")
    assert forecast_df.toPandas().forecast.between(0, len(train_rows)).all()
    train_only_forecast_df = visit_volume_forecast(
        spark, source({APPOINTMENTS: train_rows})
    )
    assert collect_sorted_rows(forecast_df.drop("actual")) == collect_sorted_rows(
        train_only_forecast_df.drop("actual")
    )


def test_segments_are_compact_and_assign_patients_to_nearest_centroid(
    spark, sample_tables
):
    segments_df = patient_segments(spark, sample_tables)
    assert_matches_sql(segments_df.drop("segment"), sample_tables, "care_use_counts")
    patients_pdf = segments_df.toPandas()
    log_features = np.log1p(patients_pdf[list(FEATURE_COLUMNS)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(patients_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.sum(axis=1).is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == patients_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[patients_pdf.index, patients_pdf.segment].sum()
        <= 0.35 * (scaled_features.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize("buyers", [0, 2])
def test_handles_fewer_distinct_feature_vectors_than_segments(spark, source, buyers):
    plans = [
        {"_id": patient_id, "patient_id": patient_id} for patient_id in range(buyers)
    ]
    source_dir = source(
        {
            REGISTRATIONS: [{"patient_id": patient_id} for patient_id in range(4)],
            PLANS: plans,
        }
    )
    assert (
        collect_sorted_rows(patient_segments(spark, source_dir), "plans", "segment")
        == [(0, 0)] * (4 - buyers) + [(1, 1)] * buyers
    )
