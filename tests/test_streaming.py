import random
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path
from time import sleep

import pytest
from pyspark.sql import DataFrameWriter

from patientflow.jobs import JOBS
from patientflow.operators.joins import MAX_BROADCAST_ROWS
from patientflow.sinks.tables import KeyedTable, StoredTable
from patientflow.sources.schemas import (
    APPOINTMENT_CHANGES,
    APPOINTMENTS,
    FEEDBACK,
    LEAD_RESPONSES,
    PLANS,
    REGISTRATIONS,
    SESSIONS,
)
from patientflow.sources.tables import TableFolder
from patientflow.streaming.appointments import follow_appointment_changes
from patientflow.streaming.follow_ups import stream_session_feedback
from patientflow.streaming.sessions import stream_care_episodes, stream_session_report
from patientflow.streaming.visits import stream_visit_dedup
from patientflow.workspace import get_shared_folder
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    make_attended_sessions,
    make_feedback_calls,
    patient,
    make_visit,
)
from tests.support import (
    LARGE_INPUT_SETTINGS,
    add_rows,
    assert_matches_sql,
    in_order,
    collect_sorted_rows,
    settings,
    stopped_at,
)

# Maps each streaming job to its output table and source tables.
STREAMS = {
    "stream_session_report": ("live_sessions", [SESSIONS]),
    "stream_visit_dedup": ("live_visits", [APPOINTMENTS]),
    "stream_daily_attendance": ("daily_attendance", [SESSIONS]),
    "stream_plan_status": ("current_plans", [PLANS]),
    "stream_lead_upsert": ("live_leads", [LEAD_RESPONSES]),
    "stream_session_feedback": ("session_follow_ups", [SESSIONS, FEEDBACK]),
    "stream_care_episodes": ("care_episodes", [SESSIONS]),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_with_out_of_order_rows_and_restarts(
    spark, source, tmp_path, name
):
    output_table, source_tables = STREAMS[name]
    tables = generate_edge_case_tables(seed=2)
    target = str(tmp_path)
    source_dir = source(
        {
            table: rows[::3] if table in source_tables else rows
            for table, rows in tables.items()
        }
    )
    JOBS[name](spark, source_dir, target=target)

    # Clear the commit log so Spark replays the batch, simulating a failure just before the checkpoint commit.
    for commit_file in (tmp_path / output_table / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    for table in source_tables:
        add_rows(source_dir, table, tables[table][1::3])
        add_rows(source_dir, table, tables[table][2::3])
    rate_limited_source = TableFolder(str(source_dir), files_per_batch=1)
    with stopped_at(output_table, after=1):
        JOBS[name](spark, rate_limited_source, target=target)
    assert_matches_sql(
        JOBS[name](spark, rate_limited_source, target=target), source_dir, name
    )


def test_stream_rejects_existing_table_without_checkpoint(spark, awkward, target):
    StoredTable(spark, f"{target}/care_episodes").append(spark.range(1), batch_id=5)
    with pytest.raises(FileNotFoundError, match="Use a new target"):
        stream_care_episodes(spark, awkward, target=target)


def test_running_stream_processes_new_rows(spark, source, target):
    source_dir = source({SESSIONS: make_attended_sessions("2025-01-01")})
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_session_report,
            spark,
            source_dir,
            target=target,
            every="100 milliseconds",
        )
        while not (spark.streams.active or future.done()):
            sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                add_rows(
                    source_dir,
                    SESSIONS,
                    make_attended_sessions("2025-01-01", "2025-01-02"),
                )
                # The first call may return after a directory listing that started before the new file existed.
                query.processAllAvailable()
                query.processAllAvailable()
            finally:
                query.stop()
    assert collect_sorted_rows(future.result(), "session_date") == [
        (datetime(2025, 1, 1),),
        (datetime(2025, 1, 2),),
    ]


def test_late_session_merges_two_episodes(spark, source, target):
    source_dir = source({SESSIONS: make_attended_sessions("2025-01-01", "2025-04-01")})
    assert stream_care_episodes(spark, source_dir, target=target).count() == 2
    add_rows(source_dir, SESSIONS, make_attended_sessions("2025-02-15", "2025-02-15"))
    episodes_df = stream_care_episodes(spark, source_dir, target=target)
    assert collect_sorted_rows(episodes_df) == [
        (1, date(2025, 1, 1), date(2025, 4, 1), 4, 3)
    ]


def test_feedback_matches_session_regardless_of_arrival_order(spark, source, target):
    source_dir = source(
        {
            SESSIONS: make_attended_sessions("2025-01-01 10:00", "2025-02-01"),
            FEEDBACK: make_feedback_calls("2025-02-02", "2025-03-04"),
        }
    )
    stream_session_feedback(spark, source_dir, target=target)
    add_rows(source_dir, FEEDBACK, make_feedback_calls("2025-01-04 10:00"))
    add_rows(
        source_dir,
        SESSIONS,
        make_attended_sessions("2025-02-28 23:59:59", "2025-03-01"),
    )
    assert collect_sorted_rows(
        stream_session_feedback(spark, source_dir, target=target),
        "session_date",
        "first_feedback",
    ) == [
        (datetime(2025, 1, 1, 10), datetime(2025, 1, 4, 10)),
        (datetime(2025, 2, 1), datetime(2025, 2, 2)),
        (datetime(2025, 2, 28, 23, 59, 59), None),
        (datetime(2025, 3, 1), datetime(2025, 3, 4)),
    ]


@pytest.mark.parametrize(
    ("job", "time"),
    [(stream_session_report, "session_date"), (stream_visit_dedup, "appointment_date")],
)
def test_future_dated_row_appears_once_in_reporting_window(
    spark, source, target, job, time
):
    days = ("2024-06-10", "2025-07-01")
    visits = [make_visit(day, 1, day) for day in days]
    source_dir = source(
        {
            SESSIONS: make_attended_sessions(*days),
            APPOINTMENTS: visits,
            REGISTRATIONS: [patient(1)],
        }
    )
    assert collect_sorted_rows(job(spark, source_dir, target=target), time) == [
        (datetime(2024, 6, 10),)
    ]
    assert collect_sorted_rows(
        job(spark, source_dir, target=target, today=date(2025, 7, 1)), time
    ) == [(datetime(2025, 7, 1),)]


def test_keeps_highest_appointment_version_across_batches_and_restarts(
    spark, tmp_path, target
):
    def make_change(
        appointment_id: str, version: int, day: int, **columns: object
    ) -> dict:
        return make_visit(
            appointment_id, 1, f"2025-01-0{day}", version=version, **columns
        )

    source_dir = tmp_path / "feed"
    tombstone = {"_id": "gone", "version": 3, "is_deleted": True}
    add_rows(
        source_dir,
        APPOINTMENT_CHANGES,
        [make_change("moved", 1, 1), make_change("stays", 2, 2), tombstone],
    )
    counts_df = follow_appointment_changes(spark, source_dir, target=target)
    assert collect_sorted_rows(counts_df) == [
        (None, date(2025, 1, 1), 1, 1, 1),
        (None, date(2025, 1, 2), 1, 1, 1),
    ]
    late_changes = [
        make_change("stays", 1, 3),
        make_change("gone", 2, 4),
        make_change("new", 1, 2, appointment_status=7),
    ]
    add_rows(
        source_dir,
        APPOINTMENT_CHANGES,
        [make_change("moved", 2, 2), make_change("moved", 2, 2), *late_changes],
    )
    with stopped_at("live_appointments"):
        follow_appointment_changes(spark, source_dir, target=target)
    assert collect_sorted_rows(
        follow_appointment_changes(spark, source_dir, target=target)
    ) == [(None, date(2025, 1, 2), 3, 2, 1)]


@pytest.mark.parametrize("repeats", [1, MAX_BROADCAST_ROWS])
def test_upserts_only_newer_versions_and_updates_counts_for_any_batch_size(
    spark, tmp_path, target, repeats
):
    def make_change(appointment_id: int, version: int) -> dict:
        choice = random.Random(f"{appointment_id}/{version}").choice
        return {
            "_id": str(appointment_id),
            "version": version,
            "is_deleted": choice([True, False, False, None]),
            "hosp_name": choice(["North", "South", None]),
            "appointment_date": choice(
                [None, *(datetime(2025, 1, day) for day in range(1, 6))]
            ),
            "appointment_status": choice([1, 5, 7, None]),
            "patient_id": choice([1, 2, None]),
            "assigned_to": f"desk {version}",
        }

    rng = random.Random(1)
    source_dir = tmp_path / "feed"
    latest_by_id = {}
    expected_upsert_counts = []
    replica_table = KeyedTable(spark, f"{target}/live_appointments", ["_id"])
    shared_dir = Path(get_shared_folder(spark))
    scratch_before = set(shared_dir.glob("patientflow-*"))
    for batch in range(3):
        changes, previous_by_id = [
            make_change(rng.randrange(40), rng.randint(1, 4)) for _ in range(40)
        ], dict(latest_by_id)
        for row in changes:
            latest_by_id[row["_id"]] = max(
                row,
                latest_by_id.get(row["_id"], row),
                key=lambda change: change["version"],
            )
        expected_upsert_counts.append(
            sum(row != previous_by_id.get(key) for key, row in latest_by_id.items())
        )
        groups = {}
        for row in latest_by_id.values():
            if row["appointment_date"] and not row["is_deleted"]:
                visitor_id = (
                    row["patient_id"] if row["appointment_status"] in (1, 5) else None
                )
                groups.setdefault(
                    (row["hosp_name"], row["appointment_date"].date()), []
                ).append(visitor_id)
        add_rows(source_dir, APPOINTMENT_CHANGES, changes + changes[:1] * repeats)
        if batch == 1:
            with stopped_at("live_appointments"):
                follow_appointment_changes(spark, source_dir, target=target)
        assert collect_sorted_rows(
            follow_appointment_changes(spark, source_dir, target=target)
        ) == in_order(
            (
                *group_key,
                len(visitor_ids),
                len(visitor_ids) - visitor_ids.count(None),
                len(set(visitor_ids) - {None}),
            )
            for group_key, visitor_ids in groups.items()
        )
        assert collect_sorted_rows(replica_table.read(), *changes[0]) == in_order(
            tuple(row.values()) for row in latest_by_id.values()
        )
    assert [
        layer.rows for layer in replica_table.version().layers
    ] == expected_upsert_counts
    assert set(shared_dir.glob("patientflow-*")) == scratch_before


def test_large_change_batch_shuffles_appointments_once(
    spark, tmp_path, target, monkeypatch
):
    def record_plans(cls: type, method_name: str) -> None:
        original_method = getattr(cls, method_name)

        def wrapper(self, *args: object, **kwargs: object):
            df = self._df if isinstance(self, DataFrameWriter) else self
            physical_plans.append(df._jdf.queryExecution().executedPlan().toString())
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    source_dir, physical_plans = tmp_path / "feed", []
    for version in (1, 2):
        add_rows(
            source_dir,
            APPOINTMENT_CHANGES,
            [make_visit("moved", 1, f"2025-01-0{version}", version=version)],
        )
        follow_appointment_changes(spark, source_dir, target=target)
    add_rows(
        source_dir,
        APPOINTMENT_CHANGES,
        [make_visit("moved", 1, "2025-01-03", version=3)] * (MAX_BROADCAST_ROWS + 1),
    )
    record_plans(DataFrameWriter, "parquet")
    record_plans(type(spark.range(0)), "checkpoint")
    with settings(spark, LARGE_INPUT_SETTINGS):
        counts_df = follow_appointment_changes(spark, source_dir, target=target)
    assert collect_sorted_rows(counts_df) == [(None, date(2025, 1, 3), 1, 1, 1)]
    assert (
        len(re.findall(r"Exchange hashpartitioning.*\b_id#", "\n".join(physical_plans)))
        == 1
    )
