"""Tests that approximate aggregates match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from patientflow import plain_sql
from patientflow.plans.renewals import approx_renewal_gap_quantiles
from patientflow.sinks.tables import StoredTable
from patientflow.visits.reach import approx_patient_reach
from tests.support import in_order, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_tables", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def exact(source_dir, query_name: str) -> list[tuple]:
    return in_order(run_sql(source_dir, plain_sql.load_statement(query_name))[1])


def test_patient_reach_is_within_error_bounds(spark, folder, target):
    exact_counts = exact(folder, "exact_reach")
    expected = [
        (
            *row[:3],
            *(
                pytest.approx(patient_count, rel=0.05, abs=2)
                for patient_count in row[3:]
            ),
        )
        for row in exact_counts
    ]
    assert (
        collect_sorted_rows(approx_patient_reach(spark, folder, target=target))
        == expected
    )
    sketches_df = StoredTable(spark, f"{target}/patient_sketches").read()
    assert {row[:3] for row in expected} <= set(
        collect_sorted_rows(sketches_df, "hosp_name", "visit_month", "visits")
    )


def test_renewal_gap_quantiles_are_within_rank_error_bounds(spark, folder):
    actual = collect_sorted_rows(approx_renewal_gap_quantiles(spark, folder))
    for (package, count, *quantiles), (exact_package, gaps) in zip(
        actual, exact(folder, "renewal_gaps"), strict=True
    ):
        assert (package, count) == (exact_package, len(gaps))
        for probability, gap in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(bisect_left(gaps, gap) + 1, bisect_right(gaps, gap) + 1)
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )
