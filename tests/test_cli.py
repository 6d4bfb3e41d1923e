"""Tests for the command-line interface."""

import shutil
from pathlib import Path

import pytest

from raincheck import queries
from raincheck.cli import main
from raincheck.queries import streams_sql
from raincheck.streaming.activity import live_counts_table
from tests.support import assert_matches_sql


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [
        line.split(maxsplit=1)[0] for line in capsys.readouterr().out.splitlines()
    ] == list(queries.by_name())


def test_describe_prints_full_description(capsys):
    main(["describe", "enrich_weather"])
    assert "rejects/weather" in capsys.readouterr().out


def test_query_writes_output_for_date_range(spark, odd, tmp_path):
    output = str(tmp_path / "result")
    main(
        [
            "query",
            "daily_geo_activity",
            "--inputs",
            odd,
            "--days",
            "2020-01-06",
            "2020-01-07",
            "--output",
            output,
        ]
    )
    assert {str(row.day) for row in spark.read.parquet(output).collect()} == {
        "2020-01-06",
        "2020-01-07",
    }


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_query"],
        ["stream_daily_activity", "--warehouse", "somewhere"],
        ["wet_spells", "--days", "2020-01-06", "2020-01-07"],
    ],
)
def test_rejects_unknown_query_or_unsupported_option(arguments):
    with pytest.raises(SystemExit):
        main(["query", *arguments, "--inputs", "anywhere"])


def refresh_catalog(inputs: str, warehouse: str, run_id: str) -> None:
    main(
        [
            "refresh",
            "--inputs",
            inputs,
            "--warehouse",
            warehouse,
            "--job",
            "refresh_catalog",
            "--run-id",
            run_id,
        ]
    )


def test_refresh_runs_only_named_job_once_per_run_id(odd, warehouse, capsys):
    refresh_catalog(odd, warehouse.folder, "today")
    refresh_catalog(odd, warehouse.folder, "today")
    outcomes = capsys.readouterr().out.splitlines()[1::2]
    assert outcomes == ["finished: refresh_catalog", "finished: nothing was left to do"]
    assert warehouse.catalog.tags() == ["today"] and not warehouse.events.tags()


def test_status_shows_latest_and_superseded_commits(odd, warehouse, capsys):
    refresh_catalog(odd, warehouse.folder, "monday")
    refresh_catalog(odd, warehouse.folder, "tuesday")
    capsys.readouterr()
    main(["status", "--warehouse", warehouse.folder])
    lines = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert [(line[0], line[-1]) for line in lines] == [
        ("catalog", "tuesday"),
        ("rejects/catalog", "tuesday"),
    ]
    main(["status", "--warehouse", warehouse.folder, "--superseded"])
    assert [Path(line).suffix for line in capsys.readouterr().out.splitlines()] == [
        ".monday"
    ] * 2


def test_stream_processes_landing_files_exactly_once(odd, warehouse, tmp_path):
    events_dir = tmp_path / "landing" / "gh_events.parquet"
    events_dir.mkdir(parents=True)
    shutil.copy(f"{odd}/gh_events.parquet", events_dir / "first.parquet")
    path_args = [
        "--inputs",
        odd,
        "--warehouse",
        warehouse.folder,
        "--landing",
        str(events_dir.parent),
    ]
    main(["stream", "count_activity", *path_args])
    main(["stream", "count_activity", *path_args])
    assert (
        assert_matches_sql(
            live_counts_table(warehouse).read(), odd, streams_sql.STREAM_DAILY_ACTIVITY
        )
        > 0
    )


def test_failed_restore_exits_with_error_message(warehouse, tmp_path):
    with pytest.raises(SystemExit, match="no finished backup"):
        main(
            [
                "restore",
                "--backup",
                str(tmp_path / "nothing"),
                "--warehouse",
                warehouse.folder,
            ]
        )
