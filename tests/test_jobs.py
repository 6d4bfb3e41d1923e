"""Tests for batch job outputs, idempotency and crash recovery."""

from contextlib import suppress
from datetime import date
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from raincheck import schemas
from raincheck.functions.dates import DayRange
from raincheck.functions.places import COUNTRY
from raincheck.operators import mappings
from raincheck.plans import jobs
from raincheck.plans.dataset import Dataset
from raincheck.plans.refresh import JOBS, Refresh
from raincheck.queries import (
    activity,
    activity_sql,
    events_sql,
    places,
    places_sql,
    profiles,
    profiles_sql,
    steps_sql,
    upkeep,
    weather,
    weather_sql,
)
from tests import builders as b
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    run_sql,
    crash_after_each_commit,
)


def write_archive(root: Path, files: dict[str, list[str]]) -> str:
    for path, lines in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text("".join(f"{line}\n" for line in lines))
    return str(root)


def test_import_loads_files_once_and_retries_quarantined_files(warehouse, tmp_path):
    files = {
        "2020/01 a+b%/parsed_events.tsv": [b.event_line("1"), b.event_line("1")],
        "2020/02/parsed_events.tsv": [
            b.event_line("2"),
            "",
            b.event_line("2", time="soon"),
        ],
        "2020/02/parsed_events.done.tsv": [b.event_line("3")],
    }
    archive = write_archive(tmp_path / "the archive", files)
    warehouse.events.seed(
        b.create_df(warehouse.spark, warehouse.events.schema, [b.event(500, "0", None)])
    )

    assert_rows(
        jobs.import_events(warehouse, archive).select("userid", "path"),
        [("1", next(iter(files)))] * 2,
    )
    assert_rows(
        warehouse.held_files.read().select("reason", "n_lines"),
        [("field_count", 1), ("timestamp", 1)],
    )
    assert (
        jobs.import_events(warehouse, archive).isEmpty()
        and len(warehouse.events.tags()) == 2
    )

    write_archive(Path(archive), {"2020/02/parsed_events.tsv": [b.event_line("2")]})
    jobs.import_events(warehouse, archive + "/")
    assert [
        userid
        for _, userid in collect_sorted_rows(
            warehouse.events.read().select("id", "userid")
        )
    ] == ["0", "1", "1", "2"]


def test_interrupted_import_loads_each_file_exactly_once(
    warehouse, tmp_path, monkeypatch
):
    archive = write_archive(
        tmp_path / "archive",
        {f"{i}/parsed_events.tsv": [b.event_line(str(i))] for i in range(3)},
    )
    crash_after_each_commit(monkeypatch, only="gh_events")
    for _ in range(2):
        with pytest.raises(Stopped):
            jobs.import_events(warehouse, archive, files_per_commit=2)
    assert jobs.import_events(warehouse, archive).isEmpty()
    assert_rows(warehouse.events.read().select("userid"), [("0",), ("1",), ("2",)])
    assert warehouse.events.read().select("id").distinct().count() == 3


def test_import_handles_hidden_directories_and_long_paths(spark, warehouse, tmp_path):
    hidden_paths = [
        f"{folder}/parsed_events.tsv"
        for folder in ("a", "_late", "a/.x,y", "_late/_later")
    ]
    archive = write_archive(
        tmp_path / "archive", dict.fromkeys(hidden_paths, [b.event_line()])
    )
    assert_rows(
        jobs.import_events(warehouse, archive).select("path"), zip(hidden_paths)
    )

    long_paths = [
        "a folder/more1=%2F/東京/" * 15 + "parsed_events.tsv",
        "parsed_events.tsv",
    ]
    input_dir = b.write_inputs(
        tmp_path / "inputs",
        event_lines=[(path, 1, b.event_line()) for path in long_paths],
    )
    assert_rows(
        jobs.import_events(
            warehouse, Dataset(spark, input_dir).unpack_archive()
        ).select("path"),
        zip(long_paths),
    )


def test_reload_replaces_only_rows_from_the_corrected_file(warehouse, tmp_path):
    def write_and_reload(**files: list[str]) -> list[tuple]:
        archive = write_archive(
            tmp_path / "archive",
            {f"{name}/parsed_events.tsv": v for name, v in files.items()},
        )
        jobs.import_events(warehouse, archive, reload=True)
        return collect_sorted_rows(warehouse.events.read().select("userid", "id"))

    first = write_and_reload(
        a=[b.event_line("1"), b.event_line("1")], b=[b.event_line("2")]
    )
    second = write_and_reload(
        a=[b.event_line("3", time="2020-02-01T00:00:00")] * 2,
        b=[b.event_line("4"), "cut off"],
    )
    assert [userid for userid, _ in second] == ["2", "3", "3"] and second[0] == first[2]
    assert write_and_reload() == second


def test_upsert_matches_sequential_updates(spark, warehouse):
    rng = Random(1)
    results = [
        (
            seq,
            rng.randrange(40),
            f"user{rng.randrange(30)}",
            rng.choice([None, "", "A"]),
            rng.choice([200, 204, 404]),
        )
        for seq in range(90)
    ]
    expected = {i: [f"user{i}", "old", 500] for i in range(8)}
    rejected_ids = set()
    warehouse.users.seed(
        b.create_df(spark, schemas.USERS, [b.user(i, "old", 500) for i in expected])
    )
    for _, user_id, login, location, code in results:
        if user_id in expected:
            expected[user_id][1:] = location, code
        elif user_id in rejected_ids or login in (row[0] for row in expected.values()):
            rejected_ids.add(user_id)
        else:
            expected[user_id] = [login, location, None]

    schema = "seq bigint, id bigint, login string, location string, code int, reject_reason string, username string"
    jobs.upsert_users(
        warehouse, b.create_df(spark, schema, rng.sample(results, len(results)))
    )
    assert_rows(
        warehouse.users.read().select("id", "login", "location", "statuscode"),
        [(i, *row) for i, row in expected.items()],
    )
    assert_rows(
        warehouse.profile_rejects.read().select("id", "reason"),
        [(i, "login_taken") for i in rejected_ids],
    )


@pytest.mark.parametrize(
    ("include_unknown", "expected"),
    [(False, []), (True, [(1, "Aldby", 200), (2, None, 404)])],
)
def test_unknown_authors_are_inserted_only_when_enabled(
    spark, warehouse, include_unknown, expected
):
    events = b.create_df(
        spark, schemas.EVENTS, [b.event(i, str(i), b.january(6)) for i in (1, 2, 3)]
    )
    responses = [
        (1, "user1", "1", 502, None, b.january(7)),
        (2, "user1", "1", 200, b.profile_body(1, "user1", "Aldby"), b.january(7)),
        (3, "user1", "1", 200, b.profile_body(1, "user1", "Later"), b.january(7)),
        (4, "user2", "2", 404, None, b.january(7)),
    ]
    jobs.refresh_profiles(
        warehouse,
        events,
        b.create_df(spark, schemas.PROFILE_RESPONSES, responses),
        include_unknown=include_unknown,
    )
    assert_rows(warehouse.users.read().select("id", "location", "statuscode"), expected)


def test_catalog_refresh_overwrites_existing_files(spark, warehouse):
    jobs.import_catalog(
        warehouse,
        b.create_df(
            spark,
            "category string, jsonrecord string",
            [("CITY", '{"id": "CITY:AA1"}')],
        ),
    )
    body = b.page_body(
        [{"id": "FIPS:AA", "name": "Côte, d'Or", "mindate": "1763-01-01", "extra": 1}]
    )
    jobs.refresh_catalog(
        warehouse,
        b.create_df(
            spark,
            schemas.CATALOG_PAGES,
            [(1, "CNTRY", 1, body[:30]), (2, "CNTRY", 1, body)],
        ),
    )
    line = """{"mindate":"1763-01-01T00:00:00.000+00:00","maxdate":null,"name":"Côte, d'Or","id":"FIPS:AA"}"""
    assert_rows(warehouse.catalog.read(), [(line, "CNTRY")])
    assert_rows(warehouse.catalog_rejects.read(), [(1, "unreadable", body[:30])])


def test_crosswalk_resolves_country_code_collision(spark, tmp_path):
    input_dir = b.write_inputs(
        tmp_path,
        locations=[b.geocoded("Aland", b.component("AA", COUNTRY))],
        country_records=[
            b.record("FIPS:AA", "Elsewhere"),
            b.record("FIPS:ZZ", "Aland"),
        ],
        country_codes=[("AA", "ZZ")],
    )
    dataset = Dataset(spark, input_dir)
    translated = mappings.place_mapping(
        dataset.geocodes(), dataset.catalog(), dataset.crosswalk()
    )
    assert (dataset.mapping().first().n_id, translated.first().n_id) == (
        "FIPS:AA",
        "FIPS:ZZ",
    )


@pytest.fixture
def town(spark, tmp_path) -> str:
    """Inputs for one city with events on four days: complete, empty, truncated and missing weather responses."""
    jan_6 = b.january(6)
    rain = [b.reading("PRCP", 1e6, jan_6), b.reading("PRCP", 2.5, jan_6, "S2")]
    return b.write_inputs(
        tmp_path / "inputs",
        gh_events=[b.event(day, "1", b.january(day, 23.9999)) for day in (6, 7, 8, 9)]
        + [b.event(1, "2", jan_6)],
        users=[b.user(1, "Aldby"), b.user(2, "aldby, aa")],
        locations=[b.city("Aldby", "Aldby"), b.city("aldby, aa", "Aldby")],
        city_records=[b.record("CITY:AA1", "Aldby, AA")],
        measurement_pages=[
            (1, "CITY:AA1", jan_6, 1, b.page_body(rain)),
            (2, "CITY:AA1", jan_6, 26, b.page_body([b.reading("TAVG", -3, jan_6)])),
            (3, "CITY:AA1", b.january(7), 1, "{}"),
            (4, "CITY:AA1", b.january(8), 1, '{"results": ['),
        ],
    )


def test_enrichment_inserts_rows_only_for_days_with_valid_responses(
    spark, town, warehouse
):
    first = collect_sorted_rows(weather.enrich_weather(spark, town, warehouse.folder))
    assert_rows(
        [row[1:4] for row in first],
        [
            (datatype, b.january(day), None)
            for day in (6, 7)
            for datatype in ("PRCP", "TAVG")
        ],
    )
    assert (
        collect_sorted_rows(weather.enrich_weather(spark, town, warehouse.folder))
        == first
    )
    assert_rows(
        warehouse.weather_rejects.read().select("seq", "reason"),
        [(1, "overflow"), (4, "unreadable")],
    )


def test_queries_read_job_outputs_from_the_warehouse(spark, town, warehouse):
    def get_pending_requests(*warehouse_args: str) -> list[tuple]:
        return collect_sorted_rows(
            weather.weather_requests(spark, town, *warehouse_args).select(
                "startdate", "count"
            )
        )

    refresh = Refresh(Dataset(spark, town, warehouse.folder), matching="all-spellings")
    refresh.run("refresh_mapping")
    assert get_pending_requests(warehouse.folder) == [
        ("2020-01-06", 2),
        ("2020-01-07", 1),
        ("2020-01-08", 1),
        ("2020-01-09", 1),
    ]
    refresh.run("enrich_weather")
    assert get_pending_requests(warehouse.folder) == [
        ("2020-01-08", 1),
        ("2020-01-09", 1),
    ]
    assert get_pending_requests() == [(f"2020-01-0{day}", 1) for day in (6, 7, 8, 9)]
    assert not warehouse.events.exists() and not warehouse.users.exists()


def test_daily_activity_supports_best_place_matching(spark, odd, warehouse):
    Refresh(Dataset(spark, odd, warehouse.folder), matching="best-place").run(
        "refresh_mapping"
    )
    daily_counts = activity.daily_geo_activity(spark, odd, warehouse.folder).select(
        "day", "location_id", "count"
    )
    assert (
        assert_matches_sql(daily_counts, odd, activity_sql.DAILY_ACTIVITY_BEST_PLACES)
        > 0
    )


def test_refresh_includes_all_pages_and_spellings_when_enabled(spark, town, warehouse):
    refresh = Refresh(
        Dataset(spark, town, warehouse.folder), matching="all-spellings", all_pages=True
    )
    refresh.run("refresh_mapping", "enrich_weather")
    assert_rows(
        warehouse.weather.read().dropna().select("datatype", "value", "count"),
        [("TAVG", Decimal(-3), 2)],
    )


@pytest.mark.parametrize(
    ("repair", "column"),
    [(weather.weather_backfill, "value"), (weather.weather_count_restate, "count")],
)
def test_repair_updates_one_column_and_is_idempotent(
    spark, odd, warehouse, repair, column
):
    changed = repair(spark, odd, warehouse.folder)
    before = Dataset(spark, odd).weather()
    after = warehouse.weather.read()
    assert_rows(after.drop(column), before.drop(column))
    assert_rows(after.exceptAll(before).select("id"), changed.select("id"))
    assert not changed.isEmpty() and repair(spark, odd, warehouse.folder).isEmpty()


def test_mapping_refresh_is_idempotent(spark, odd, warehouse):
    places.mapping_refresh(spark, odd, warehouse.folder)
    stored = collect_sorted_rows(warehouse.mapping.read().drop("components"))
    assert_rows(
        places.mapping_refresh(spark, odd, warehouse.folder)
        .select("change")
        .distinct(),
        [("same",)],
    )
    assert_rows(warehouse.mapping.read().drop("components"), stored)


def test_mapping_refresh_diffs_against_the_active_mapping(spark, odd, warehouse):
    places.countries_in_profiles(spark, odd, warehouse.folder)
    jobs.refresh_catalog(warehouse, Dataset(spark, odd).catalog_pages())
    assert_matches_sql(
        places.mapping_refresh(spark, odd, warehouse.folder),
        odd,
        places_sql.MAPPING_REFRESH,
    )


@pytest.mark.parametrize("job", [profiles.refresh_profiles, profiles.users_upsert])
def test_profile_job_is_idempotent(spark, sample, warehouse, job):
    first = collect_sorted_rows(job(spark, sample, warehouse.folder))
    assert_rows(job(spark, sample, warehouse.folder), first)


def test_daily_activity_filters_by_inclusive_date_range(spark, town):
    daily_counts = activity.daily_geo_activity(
        spark, town, days=DayRange(date(2020, 1, 7), date(2020, 1, 8))
    )
    assert_rows(
        daily_counts.select("day", "count"),
        [(date(2020, 1, 7), 1), (date(2020, 1, 8), 1)],
    )


def test_report_is_sorted_in_collation_order(spark, tmp_path):
    names = [None, "a b", "a-b", "a1", "ab", "Ab", "áb", "b", "Z"]
    expected = [
        (name, value) for name in names for value in (Decimal(-1), Decimal(2), None)
    ]
    rows = [
        (i, "PRCP", b.january(i), value, name, "P", 1)
        for i, (name, value) in enumerate(Random(2).sample(expected, len(expected)))
    ]
    report = weather.precipitation_report(
        spark, b.write_inputs(tmp_path, location_weather=rows)
    ).collect()
    assert [(row.location_name, row.measurement) for row in report] == expected


def build_expected_refresh_tables(input_dir: str, output_dir: Path) -> str:
    """Apply each job's reference SQL sequentially to a copy of the input tables."""
    output_dir.mkdir()
    for table in schemas.INPUT_TABLES:
        pq.write_table(
            run_sql(input_dir, f"FROM {table}"), output_dir / f"{table}.parquet"
        )
    import_sql = (
        f"SELECT 0, * EXCLUDE (path) FROM ({events_sql.IMPORTED_EVENTS_WITHOUT_IDS})"
    )
    for table, sql in {
        "gh_events": f"FROM gh_events UNION ALL {import_sql}",
        "users": profiles_sql.REFRESH_PROFILES,
        "country_records": f"SELECT jsonrecord FROM ({steps_sql.CATALOG_NDJSON_SINK}) WHERE category = 'CNTRY'",
        "city_records": f"SELECT jsonrecord FROM ({steps_sql.CATALOG_NDJSON_SINK}) WHERE category = 'CITY'",
        "location_weather": weather_sql.ENRICHED_WEATHER_WITHOUT_IDS,
    }.items():
        pq.write_table(run_sql(str(output_dir), sql), output_dir / f"{table}.parquet")
    return str(output_dir)


def test_full_refresh_matches_running_jobs_sequentially(spark, sample, tmp_path):
    expected_dir = build_expected_refresh_tables(sample, tmp_path / "expected")
    assert_matches_sql(
        upkeep.full_refresh(spark, sample),
        expected_dir,
        weather_sql.PRECIPITATION_REPORT,
    )


def test_refresh_recovers_from_a_crash_after_every_commit(
    spark, odd, warehouse, tmp_path, monkeypatch
):
    dataset = Dataset(spark, odd, warehouse.folder)
    refresh = Refresh(dataset, dataset.unpack_archive())
    crashes = crash_after_each_commit(monkeypatch)
    for _ in range(4 * len(JOBS)):
        with suppress(Stopped):
            refresh.run()
    assert len(crashes) > 2 * len(JOBS) and refresh.run() == []
    expected_dir = build_expected_refresh_tables(odd, tmp_path / "expected")
    assert_matches_sql(refresh.report(), expected_dir, weather_sql.PRECIPITATION_REPORT)
