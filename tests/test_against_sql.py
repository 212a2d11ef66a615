"""Run each job on sample, edge-case and empty tables, comparing against its reference SQL where available."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from patientflow import plain_sql
from patientflow.jobs import JOBS
from patientflow.leads.discovery import NoLeadsError
from tests.support import LARGE_INPUT_SETTINGS, assert_matches_sql, settings

# The edge-case tables also run with edge-case session settings. This time zone skips midnight when DST starts.
EDGE_CASE_SETTINGS = LARGE_INPUT_SETTINGS | {
    "spark.sql.session.timeZone": "America/Havana",
    "spark.sql.ansi.enabled": False,
}
# These jobs read an export and a change feed instead of the source tables, and are tested separately.
JOBS_WITH_OTHER_INPUTS = ("import_leads_tab", "follow_appointment_changes")


@pytest.fixture(scope="module", params=["sample_tables", "awkward", "empty_tables"])
def comparisons(request, spark) -> dict[str, Future]:
    """Check the selected jobs concurrently, since a single small job leaves most cores idle."""
    source_dir = request.getfixturevalue(request.param)
    is_empty = request.param == "empty_tables"

    def check_job(name: str) -> None:
        if is_empty and name == "lead_key_discovery":
            with pytest.raises(NoLeadsError):
                JOBS[name](spark, source_dir)
        elif plain_sql.has_statement(name):
            assert_matches_sql(JOBS[name](spark, source_dir), source_dir, name)
        else:
            assert bool(JOBS[name](spark, source_dir).collect()) == (
                not is_empty or name == "lead_stage_win_chance"
            )

    selected_jobs = {
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    }
    with settings(
        spark, EDGE_CASE_SETTINGS if request.param == "awkward" else {}
    ), ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check_job, name) for name in sorted(selected_jobs)}


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITH_OTHER_INPUTS]
)
def test_job_produces_expected_result(comparisons, name):
    comparisons[name].result()
