from collections import Counter
from datetime import date
from itertools import groupby, pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from patientflow import plain_sql
from patientflow.leads import wide_table
from patientflow.leads.discovery import INITIAL_PROBES, NoLeadsError, lead_key_discovery
from patientflow.leads.ingest import lead_response_ingest
from patientflow.leads.sheet import lead_sheet_index
from patientflow.leads.sheet_sync import (
    UnfinishedCrawlError,
    lead_sheet_reconcile,
    lead_sheet_upsert,
    removed_leads_delete,
)
from patientflow.leads.stages import lead_stage_win_chance
from patientflow.leads.wide_table import TooManyFieldsError, lead_schema_evolution
from patientflow.sinks.tables import StoredTable
from patientflow.sources.schemas import LEAD_HEADER, LEAD_RESPONSES, LEAD_SHEET
from patientflow.sources.tables import read_table
from tests.builders import make_crawl_responses, make_response
from tests.support import (
    add_rows,
    assert_matches_sql,
    get_file_mtimes,
    collect_sorted_rows,
    run_sql,
    stopped_at,
)


def test_missing_tab_is_created_with_header_once(spark, tmp_path, target):
    assert lead_sheet_index(spark, tmp_path, target=target).isEmpty()
    mtimes = get_file_mtimes(Path(target))
    assert [file.read_text() for file in mtimes if file.suffix == ".csv"] == [
        f"{','.join(LEAD_HEADER)}\n"
    ]
    lead_sheet_index(spark, tmp_path, target=target)
    assert get_file_mtimes(Path(target)) == mtimes


def test_upsert_appends_leads_below_header_of_new_tab(spark, tmp_path, target):
    add_rows(
        tmp_path,
        LEAD_RESPONSES,
        [make_response(1, [{"lead_id": 9}, {"lead_id": " 10"}])],
    )
    merged_df = lead_sheet_upsert(spark, tmp_path, target=target)
    assert collect_sorted_rows(merged_df, "row_no", "lead_id", "action") == [
        (2, "10", "inserted"),
        (3, "9", "inserted"),
    ]


def test_upsert_skips_responses_before_since_date(spark, source):
    responses = [
        make_response(1, [{"lead_id": "old"}], fetched_at="2025-06-13 23:59"),
        make_response(2, [{"lead_id": "new"}]),
    ]
    merged_df = lead_sheet_upsert(
        spark, source({LEAD_RESPONSES: responses}), since=date(2025, 6, 14)
    )
    assert collect_sorted_rows(merged_df, "lead_id") == [("new",)]


def test_repeated_upsert_and_interrupted_delete_leave_sheet_unchanged(
    spark, awkward, target
):
    merged_rows = collect_sorted_rows(
        lead_sheet_upsert(spark, awkward, target=target).drop("action")
    )
    assert collect_sorted_rows(read_table(spark, target, LEAD_SHEET)) == merged_rows
    rerun_df = lead_sheet_upsert(spark, awkward, target=target)
    assert rerun_df.filter(F.col("action") == "inserted").isEmpty()
    with stopped_at("Leads"):
        removed_leads_delete(spark, awkward, target=target)
    assert collect_sorted_rows(read_table(spark, target, LEAD_SHEET)) == merged_rows


def test_in_place_sync_reconciles_tab_with_crm(spark, source):
    sheet_rows = [("1", "stale"), ("gone", "x"), (None, "a note, kept"), ("gone ", "y")]
    source_dir = source(
        {
            LEAD_SHEET: [
                {"row_no": n, "lead_id": lead_id, "comments": text}
                for n, (lead_id, text) in enumerate(sheet_rows, 2)
            ],
            LEAD_RESPONSES: [
                make_response(1, [{"lead_id": 1, "comments": "fresh"}, {"lead_id": 2}])
            ],
        }
    )
    lead_sheet_upsert(spark, source_dir, target=str(source_dir))
    deleted_counts = [
        removed_leads_delete(spark, source_dir, target=str(source_dir))
        .filter("removed")
        .count()
        for _ in range(2)
    ]
    assert deleted_counts == [2, 0]
    synced_rows = collect_sorted_rows(
        read_table(spark, source_dir, LEAD_SHEET), "row_no", "lead_id", "comments"
    )
    assert synced_rows == [(2, "1", "fresh"), (3, None, "a note, kept"), (4, "2", "")]
    assert collect_sorted_rows(lead_sheet_reconcile(spark, source_dir), "state") == [
        ("same",),
        ("same",),
    ]


def test_empty_crawl_deletes_no_leads(spark, source):
    responses = [
        make_response(1, [{"lead_id": 2}], http_status=500),
        make_response(2, [{"lead_id": 2}], fetched_at="2025-05-31"),
    ]
    source_dir = source(
        {LEAD_SHEET: [{"row_no": 7, "lead_id": "1"}], LEAD_RESPONSES: responses}
    )
    assert collect_sorted_rows(removed_leads_delete(spark, source_dir)) == [
        (7, "1", False, 2)
    ]


def test_scheduled_delete_requires_finished_crawl(spark, source, target):
    sheet_rows = [{"row_no": row_no, "lead_id": str(row_no)} for row_no in (2, 3, 4, 5)]
    source_dir = source(
        {
            LEAD_SHEET: sheet_rows,
            LEAD_RESPONSES: make_crawl_responses(
                1, "2025-06-14", [{"lead_id": 2}, {"lead_id": 3}]
            ),
        }
    )
    with pytest.raises(UnfinishedCrawlError, match="Crawl 1 "):
        removed_leads_delete(spark, source_dir, target=target, only_if_finished=True)
    assert not Path(target).exists()
    add_rows(
        source_dir,
        LEAD_RESPONSES,
        [make_response(999, [{"lead_id": 4}], page_offset=2)],
    )
    removed_df = removed_leads_delete(
        spark, source_dir, target=target, only_if_finished=True
    ).filter("removed")
    assert collect_sorted_rows(removed_df, "lead_id") == [("5",)]


def test_key_discovery_skips_malformed_responses_beyond_initial_probes(spark, source):
    # The truncated response bodies are synthetic.
    malformed_responses = [
        make_response(n, '{"lead_data":[{"lead_id":') for n in range(INITIAL_PROBES + 1)
    ]
    with pytest.raises(NoLeadsError, match="No stage holds a lead"):
        lead_key_discovery(spark, source({LEAD_RESPONSES: malformed_responses}))
    valid_responses = [
        make_response(900, [{"later": 1}], stage_id=5),
        make_response(901, [{"b": None, "a": {"c": 1}}], stage_id=4),
    ]
    keys_df = lead_key_discovery(
        spark, source({LEAD_RESPONSES: malformed_responses + valid_responses})
    )
    assert collect_sorted_rows(keys_df) == [(4, 901, "a", 2), (4, 901, "b", 1)]


def test_ingest_quarantines_invalid_entries_and_responses(spark, source, target):
    responses = [
        make_response(
            1, [{"lead_id": " a "}, {"lead_id": " "}, None, "text", {"lead_id": 2}]
        ),
        make_response(2, [{"lead_id": "b"}], http_status=500),
        make_response(3, None, http_status=None),
        make_response(4, "<html>"),
        make_response(5, "{}"),
        make_response(6, []),
    ]
    leads_df = lead_response_ingest(
        spark, source({LEAD_RESPONSES: responses}), target=target
    )
    assert collect_sorted_rows(leads_df, "request_id", "entry_no", "lead_id") == [
        (1, 1, "a"),
        (1, 5, "2"),
    ]
    assert collect_sorted_rows(
        StoredTable(spark, f"{target}/rejected_entries").read(),
        "entry_no",
        "entry",
        "reason",
    ) == [
        (2, '{"lead_id":" "}', "no_lead_id"),
        (3, None, "not_an_object"),
        (4, "text", "not_an_object"),
    ]
    assert collect_sorted_rows(
        StoredTable(spark, f"{target}/rejected_responses").read(),
        "request_id",
        "body",
        "reason",
    ) == [
        (2, responses[1]["body"], "http_error"),
        (3, None, "no_answer"),
        (4, "<html>", "unreadable_body"),
        (5, "{}", "no_lead_array"),
    ]


def test_ingest_is_idempotent_after_interruption(spark, awkward, target):
    with stopped_at("rejected_entries"):
        lead_response_ingest(spark, awkward, target=target)
    lead_response_ingest(spark, awkward, target=target)
    assert_matches_sql(
        lead_response_ingest(spark, awkward, target=target),
        awkward,
        "lead_response_ingest",
    )
    for table_name in ("rejected_entries", "rejected_responses"):
        rejected_rows = collect_sorted_rows(
            StoredTable(spark, f"{target}/{table_name}").read()
        )
        assert len(set(rejected_rows)) == len(rejected_rows) > 0


def test_ingest_loads_late_arriving_response_with_lower_id(spark, source, target):
    source_dir = source({LEAD_RESPONSES: [make_response(5, [{"lead_id": "first"}])]})
    lead_response_ingest(spark, source_dir, target=target)
    add_rows(
        source_dir,
        LEAD_RESPONSES,
        [
            make_response(3, [{"lead_id": "late"}]),
            make_response(6, [{"lead_id": "next"}]),
        ],
    )
    assert collect_sorted_rows(
        lead_response_ingest(spark, source_dir, target=target), "request_id"
    ) == [(3,), (5,), (6,)]


def test_schema_evolution_adds_columns_and_widens_types(spark, source, target):
    first_lead = {"lead_id": 1, "budget": 5, "score": 1, "campaign": None}
    source_dir = source(
        {
            LEAD_RESPONSES: [
                make_response(1, [first_lead, None], fetched_at="2025-04-15")
            ]
        }
    )
    assert (
        dict(lead_schema_evolution(spark, source_dir, target=target).dtypes)["budget"]
        == "bigint"
    )
    mtimes = get_file_mtimes(Path(target))

    second_lead = {
        "lead_id": 2,
        "budget": "high",
        "score": 0.5,
        "Score": True,
        "campaign": {"code": "x"},
        "tags": ["a"],
    }
    add_rows(source_dir, LEAD_RESPONSES, [make_response(2, [second_lead])])
    wide_df = lead_schema_evolution(spark, source_dir, target=target)
    assert collect_sorted_rows(
        wide_df, "lead_id", "budget", "score", "score_2", "campaign_code", "tags"
    ) == [
        (1, "5", 1.0, None, None, None),
        (2, "high", 0.5, True, "x", '["a"]'),
    ]
    assert mtimes.items() <= get_file_mtimes(Path(target)).items()


def test_flattens_wide_records_with_nested_and_empty_fields(spark, source):
    lead = {
        "a": {"b": {"c": {"d": {"e": {"f": 5}}}}},
        "a/b": 3,
        "never": None,
        "hollow": {},
    }
    lead |= {f"field{i}": i for i in range(600)}
    (row,) = lead_schema_evolution(
        spark, source({LEAD_RESPONSES: [make_response(1, [lead])]})
    ).collect()
    assert (row.a_b_c_d_e_f, row.a_b, row.never, row.hollow) == (5, 3, None, None)
    assert [row[f"field{i}"] for i in range(600)] == list(range(600))


def test_repeated_type_widening_preserves_values_and_commits_once_per_load(
    spark, source, target
):
    source_dir = source(
        {
            LEAD_RESPONSES: [
                make_response(0, [], fetched_at="2025-01-01"),
                make_response(1, "<html>"),
            ]
        }
    )
    for request_id, (phone, expected_type) in enumerate(
        [(9876543210, "bigint"), (1.5, "double"), ("n/a", "string")], 2
    ):
        add_rows(
            source_dir, LEAD_RESPONSES, [make_response(request_id, [{"phone": phone}])]
        )
        assert (
            dict(lead_schema_evolution(spark, source_dir, target=target).dtypes)[
                "phone"
            ]
            == expected_type
        )
    assert collect_sorted_rows(
        lead_schema_evolution(spark, source_dir, target=target), "phone"
    ) == [
        ("1.5",),
        ("9876543210",),
        ("n/a",),
    ]
    assert StoredTable(spark, f"{target}/lead_fields").version().number == 3


def test_schema_evolution_rejects_too_many_fields(spark, source, target, monkeypatch):
    monkeypatch.setattr(wide_table, "WIDEST_TABLE", 2)
    with pytest.raises(TooManyFieldsError, match="over 2 fields"):
        lead_schema_evolution(
            spark,
            source({LEAD_RESPONSES: [make_response(1, [{"a": 1, "b": 2, "c": 3}])]}),
            target=target,
        )
    assert not Path(target).exists()


def test_wide_table_contains_every_lead_object(spark, awkward):
    columns_sql = "lead ->> 'lead_id', lead ->> 'comments', lead ->> 'budget', lead -> 'a/b' ->> 'c'"
    lead_objects_sql = plain_sql.load_statement("lead_objects")
    _, expected = run_sql(
        awkward, f"SELECT request_id, entry_no, {columns_sql} FROM ({lead_objects_sql})"
    )
    wide_df = lead_schema_evolution(spark, awkward)
    assert collect_sorted_rows(
        wide_df, "request_id", "entry_no", "lead_id", "comments", "budget", "a_b_c"
    ) == sorted(expected)


def test_win_probabilities_match_iterative_markov_solution(spark, sample_tables):
    history_sql = f"SELECT lead_id, stage_id FROM ({plain_sql.load_statement('sightings')}) ORDER BY 1, fetched_at, request_id"
    stage_visits = [
        visit for visit, _ in groupby(run_sql(sample_tables, history_sql)[1])
    ]
    transitions = Counter(
        (prev[1], curr[1])
        for prev, curr in pairwise(stage_visits)
        if prev[0] == curr[0]
    )
    outgoing_counts = {
        stage: sum(transitions[stage, dst] for dst in range(1, 25))
        for stage in range(1, 25)
    }
    win_probs = dict.fromkeys(outgoing_counts, 0.0) | {23: 1.0}
    for _ in range(1_000):
        for stage in range(1, 23):
            win_probs[stage] = sum(
                transitions[stage, dst] * win_probs[dst] for dst in win_probs
            ) / max(outgoing_counts[stage], 1)
    expected = [
        (stage, outgoing_counts[stage], pytest.approx(win_probs[stage]))
        for stage in outgoing_counts
    ]
    assert collect_sorted_rows(lead_stage_win_chance(spark, sample_tables)) == expected


def test_closed_stage_cycle_has_zero_win_probability(spark, source):
    paths = {
        "loop": [5, 6, 5],
        "won": [3, 3, 23, 24],
        "lost": [3, 24],
        "trapped": [3, 25, 5],
        "stuck": [3, 7],
    }
    stage_visits = [
        (lead_id, stage) for lead_id, path in paths.items() for stage in path
    ]
    responses = [
        make_response(n, [{"lead_id": lead_id}], stage_id=stage)
        for n, (lead_id, stage) in enumerate(stage_visits)
    ]
    win_probs_df = lead_stage_win_chance(
        spark, source({LEAD_RESPONSES: responses})
    ).filter("moves_out > 0")
    assert collect_sorted_rows(win_probs_df) == [
        (3, 4, 0.25),
        (5, 1, 0.0),
        (6, 1, 0.0),
        (23, 1, 1.0),
    ]
