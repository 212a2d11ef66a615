import inspect
from datetime import date
from pathlib import Path

import pytest

from patientflow.cli import CRM_TOKEN_ENV_VAR, build_parser, main
from patientflow.jobs import JOBS
from patientflow.sinks.tabs import Tab
from patientflow.sources.database import Database
from tests.support import assert_matches_sql


def test_report_is_published_without_printing_rows(spark, awkward, target, capsys):
    main(
        [
            "session_report_sync",
            "--source",
            str(awkward),
            "--target",
            target,
            "--today",
            "2025-06-15",
        ]
    )
    assert_matches_sql(
        Tab(spark, target, "Session").read(), awkward, "session_report_sync"
    )
    assert capsys.readouterr().out == ""


def test_result_is_printed_or_written_to_output_path(spark, awkward, tmp_path, capsys):
    args = ["marketer_leaderboard", "--source", str(awkward), "--places", "1"]
    main(args)
    assert "new_patients" in capsys.readouterr().out
    for file_format in ("parquet", "csv"):
        main([*args, "--output", str(tmp_path / file_format), "--format", file_format])
        output_df = spark.read.load(
            str(tmp_path / file_format), file_format, header=True
        )
        assert {int(row.place) for row in output_df.collect()} == {1}


def test_today_defaults_to_current_date_and_target_is_required():
    assert (
        build_parser().parse_args(["lapsed_plans", "--source", "tables"]).today
        == date.today()
    )
    with pytest.raises(SystemExit):
        build_parser().parse_args(["report_refresh_run", "--source", "tables"])


def test_crawl_replay_requires_explicit_flag():
    crawl_args = ["crm_live_fetch", "--source", "tables", "--target", "tables"]
    assert build_parser().parse_args([*crawl_args, "--replay"]).crm is None
    with pytest.raises(SystemExit):
        build_parser().parse_args(crawl_args)


def test_secrets_are_read_from_environment(spark, monkeypatch):
    # The credentials and token are dummy test values.
    captured_sources = []

    def capture_source(spark, source):
        """Record the source passed to the job."""
        captured_sources.append(source)
        return spark.range(0)

    monkeypatch.setitem(JOBS, "probe", capture_source)
    monkeypatch.setenv("PATIENTFLOW_DB_USER", "reader")
    monkeypatch.setenv("PATIENTFLOW_DB_PASSWORD", "made-up")
    main(["probe", "--source", "jdbc:none:clinic", "--column", "advice", "suggest_rpp"])
    credentials = {"user": "reader", "password": "made-up"}
    assert captured_sources == [
        Database("jdbc:none:clinic", credentials, renamed={"advice": "suggest_rpp"})
    ]

    crawl_args = [
        "crm_live_fetch",
        "--source",
        "tables",
        "--target",
        "tables",
        "--crm",
        "https://crm.example/leads",
    ]
    monkeypatch.setenv(CRM_TOKEN_ENV_VAR, "made-up")
    assert build_parser().parse_args(crawl_args).crm.token == "made-up"
    monkeypatch.delenv(CRM_TOKEN_ENV_VAR)
    with pytest.raises(SystemExit, match=CRM_TOKEN_ENV_VAR):
        build_parser().parse_args(crawl_args)


def test_every_job_is_documented_in_help_and_readme():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name, job in JOBS.items()
        if f"`{name}`" not in readme or not inspect.getdoc(job)
    ] == []
    assert all(name in build_parser().format_help() for name in JOBS)
