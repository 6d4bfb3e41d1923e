"""Tests for streaming jobs with late data, out-of-order arrival and crashes."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.plans import jobs
from raincheck.plans.dataset import Dataset
from raincheck.plans.refresh import Refresh
from raincheck.queries import streams, streams_sql
from raincheck.sources.event_files import stream_lines
from raincheck.sources.inputs import Inputs
from raincheck.sources.scratch import get_checkpoint_dir
from raincheck.sources.tables import Table
from raincheck.streaming import activity, events, profiles, replay, weather
from raincheck.streaming.sinks import catch_up, foreach_batch, read_batch_days
from tests import builders as b
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
    crash_after_each_commit,
)

ORDER_INDEPENDENT_QUERIES = [
    "stream_daily_activity",
    "stream_activity_weather_join",
    "stream_page_completion",
    "stream_event_dedup",
]
ORDER_DEPENDENT_QUERIES = [
    "stream_events_ingest",
    "stream_profile_candidates",
    "stream_users_upsert",
    "stream_enrich_weather",
]
WITHOUT_IDS = {
    "stream_enrich_weather": streams_sql.STREAMED_WEATHER_WITHOUT_IDS,
    "stream_event_dedup": f"SELECT * EXCLUDE (id) FROM ({streams_sql.STREAM_EVENT_DEDUP})",
}


def catch_up_despite_crashes(job) -> None:
    for _ in range(10):
        try:
            return catch_up(job)
        except StreamingQueryException as exc:
            assert "Stopped" in str(exc)
    pytest.fail("the job keeps writing")


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_QUERIES + ORDER_DEPENDENT_QUERIES)
def test_crash_after_each_commit_does_not_change_results(spark, odd, monkeypatch, name):
    class CrashingReplay(replay.Replay):
        def add_table(self, table, df, order_by):
            arrival_order = (
                F.hash(order_by)
                if name in ORDER_INDEPENDENT_QUERIES
                else F.col(order_by)
            )
            super().add_table(table, df.withColumn("turn", arrival_order), "turn")

        def play(self, job):
            crashes = crash_after_each_commit(monkeypatch)
            super().play(job)
            assert len(crashes) >= replay.BATCHES

    monkeypatch.setattr(replay, "catch_up", catch_up_despite_crashes)
    monkeypatch.setattr(streams, "Replay", CrashingReplay)

    result_df = getattr(streams, name)(spark, odd)
    if name in WITHOUT_IDS:
        assert_matches_sql(result_df.drop("id"), odd, WITHOUT_IDS[name])
    else:
        assert_matches_sql(result_df, odd, getattr(streams_sql, name.upper()))


@pytest.mark.parametrize("dataset", ["sample", "odd"])
def test_closed_day_counts_include_all_on_time_events(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    bounds = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(
            run_sql(data_dir, streams_sql.CLOSED_DAY_COUNT_BOUNDS)
        )
    }
    emitted_rows = collect_sorted_rows(
        streams.stream_closed_day_activity(spark, data_dir)
    )
    counts = {row[:3]: row[3] for row in emitted_rows}
    assert len(counts) == len(emitted_rows) > 0 and counts.keys() <= bounds.keys()
    assert all(
        on_time <= counts.get(key, 0) <= total
        for key, (on_time, total) in bounds.items()
    )


def land_and_process(job, landing: Inputs, table: str, rows: list) -> None:
    table_dir = Path(landing.path(table))
    b.write_file(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        schemas.INPUT_TABLES[table],
        rows,
    )
    catch_up_despite_crashes(job)


@pytest.fixture
def landing(spark, tmp_path) -> Inputs:
    landing = Inputs(spark, str(tmp_path / "landing"))
    for table in schemas.INPUT_TABLES:
        Path(landing.path(table)).mkdir(parents=True)
    return landing


@pytest.fixture
def locate(spark, warehouse, at_scale) -> activity.Locator:
    users_df = b.create_df(spark, schemas.USERS, [b.user(1, "Aldby")])
    locations_df = b.create_df(
        spark,
        "profile_location string, location_id string, location_name string",
        [("Aldby", "P", "Aldby")],
    )
    history_df = b.create_df(
        spark, schemas.EVENTS, [b.event(i, "1", None) for i in range(9)]
    )
    return activity.Locator(users_df, locations_df, history_df, warehouse, "test")


def test_batch_is_preaggregated_by_author_before_shuffle(spark, locate):
    counts_df = locate.count(
        b.create_df(spark, "userid string, day date", [("1", date(2020, 1, 6))] * 50)
    )
    plan = get_executed_plan(counts_df)
    assert "Join" in plan and not re.search(
        "Join|Exchange", plan[plan.index("partial_count") : plan.index("Scan")]
    )
    assert_rows(counts_df, [(date(2020, 1, 6), "P", "Aldby", 50)])


def test_late_events_increment_daily_counts_across_rewrites(
    warehouse, landing, locate, monkeypatch
):
    monkeypatch.setattr("raincheck.sources.tables.UPSERTS_BEFORE_REWRITE", 1)
    job = activity.update_live_counts(landing.stream("gh_events"), locate, warehouse)
    for author, days in (("1", [6, 6, 7]), ("1", [6, 8]), ("unknown", [6]), ("1", [6])):
        land_and_process(
            job,
            landing,
            "gh_events",
            [b.event(day, author, b.january(day)) for day in days],
        )
    expected = [
        (date(2020, 1, day), "P", "Aldby", n) for day, n in ((6, 4), (7, 1), (8, 1))
    ]
    assert_rows(activity.live_counts_table(warehouse).read(), expected)


def test_live_counts_resume_without_previous_state_store(
    warehouse, landing, locate, tmp_path
):
    target = activity.live_counts_table(warehouse)
    event_stream = landing.stream("gh_events")
    counts_df = (
        locate(event_stream)
        .groupBy(F.to_date("createdat").alias("day"), "location_id", "location_name")
        .count()
    )
    land_and_process(
        foreach_batch(counts_df, target, target.upsert, "update"),
        landing,
        "gh_events",
        [b.event(1, "1", b.january(6, 12))],
    )
    Path(target.path, "_progress", "state").rename(tmp_path / "earlier_state")
    land_and_process(
        activity.update_live_counts(event_stream, locate, warehouse),
        landing,
        "gh_events",
        [b.event(2, "1", b.january(6))],
    )
    assert_rows(target.read(), [(date(2020, 1, 6), "P", "Aldby", 2)])


def test_deduplicated_events_are_imported_exactly_once(
    spark, warehouse, landing, tmp_path
):
    inputs = b.write_inputs(
        tmp_path / "inputs", gh_events=[b.event(50, "1", b.january(6))]
    )
    dataset = Dataset(spark, inputs, warehouse.folder)
    job = events.deduplicate(landing.stream("gh_events"), warehouse)
    land_and_process(
        job,
        landing,
        "gh_events",
        [b.event(i, author, b.january(6)) for i, author in enumerate("122")],
    )
    land_and_process(job, landing, "gh_events", [b.event(50, "3", None)])
    Refresh(dataset).run("import_events")
    land_and_process(
        job,
        landing,
        "gh_events",
        [b.event(4, "2", b.january(6)), b.event(5, "4", b.january(7))],
    )
    for _ in range(2):
        jobs.import_unique_events(warehouse)
    assert_rows(dataset.events().select("userid"), zip("1234"))
    assert (
        dataset.events().select("id").distinct().count() == 4
        and len(warehouse.events.tags()) == 3
    )


def test_any_event_advances_watermark_and_closed_days_ignore_late_events(
    warehouse, landing, locate, monkeypatch
):
    job = activity.count_closed_days(landing.stream("gh_events"), locate, warehouse)
    closed_counts = activity.closed_counts_table(warehouse)
    crash_after_each_commit(monkeypatch)

    land_and_process(
        job,
        landing,
        "gh_events",
        [b.event(1, "1", b.january(6, 1)), b.event(2, "1", b.january(7, 23.9999))],
    )
    assert closed_counts.read().isEmpty()
    land_and_process(
        job,
        landing,
        "gh_events",
        [b.event(3, "1", b.january(6, 23)), b.event(4, None, b.january(8))],
    )
    assert_rows(closed_counts.read(), [(date(2020, 1, 6), "P", "Aldby", 2)])
    land_and_process(job, landing, "gh_events", [b.event(5, "1", b.january(6, 12))])
    assert_rows(closed_counts.read(), [(date(2020, 1, 6), "P", "Aldby", 2)])


def test_duplicate_lookups_and_rejected_ids_are_tracked_across_batches(
    spark, warehouse, landing
):
    def make_ok_response(seq, user_id, login, location):
        return (
            seq,
            login,
            str(user_id),
            200,
            b.profile_body(user_id, login, location),
            b.january(1),
        )

    warehouse.users.seed(b.create_df(spark, schemas.USERS, [b.user(1, "old")]))
    job = profiles.upsert_profile_responses(
        landing.stream("profile_responses"), warehouse
    )
    initial_responses = [
        make_ok_response(1, 1, "user1", "first"),
        make_ok_response(2, 2, "user1", "taken"),
        make_ok_response(3, 3, "user3", "new"),
    ]
    land_and_process(
        job,
        landing,
        "profile_responses",
        [*initial_responses, make_ok_response(4, 1, "user1", "second")],
    )
    land_and_process(
        job,
        landing,
        "profile_responses",
        [*initial_responses, make_ok_response(5, 2, "free", "still refused")],
    )
    assert_rows(
        warehouse.users.read().select("id", "location", "statuscode"),
        [(1, "second", 200), (3, "new", None)],
    )


def test_username_is_requested_once_without_reading_previous_requests(
    spark, warehouse, landing, at_scale, monkeypatch
):
    users_df = b.create_df(
        spark,
        schemas.USERS,
        [b.user(1), b.user(2), b.user(3, "Aldby"), b.user(4, statuscode=404)],
    )
    history_df = b.create_df(
        spark, schemas.EVENTS, [b.event(i, "1", None) for i in range(9)]
    )
    job = profiles.request_profiles(
        landing.stream("gh_events"), users_df, history_df, warehouse
    )
    initial_events = [
        b.event(6, "1", b.january(2)),
        b.event(5, "1", b.january(3)),
        b.event(7, "3", b.january(3)),
    ]
    late_events = [
        b.event(1, "1", b.january(1)),
        b.event(2, "2", b.january(1), username="user1"),
    ]
    with monkeypatch.context() as patch:
        patch.delattr(Table, "read")
        land_and_process(job, landing, "gh_events", initial_events)
        land_and_process(
            job,
            landing,
            "gh_events",
            [
                *late_events,
                b.event(8, "2", b.january(4)),
                b.event(9, "4", b.january(4)),
            ],
        )
    requests_df = profiles.profile_requests_table(warehouse).read()
    assert_rows(
        requests_df, [("user1", 5, "1", b.january(3)), ("user2", 8, "2", b.january(4))]
    )


def test_pending_weather_accumulates_across_restarts(spark, warehouse, landing):
    def create_job(day: int):
        schema = "location_id string, day date, location_name string, count bigint"
        pending_df = b.create_df(
            spark, schema, [("P", b.january(day).date(), "Aldby", day)]
        )
        return weather.enrich(
            landing.stream("measurement_pages"), pending_df, warehouse
        )

    create_job(6)
    land_and_process(
        create_job(7),
        landing,
        "measurement_pages",
        [(day, "P", b.january(day), 1, "{}") for day in (6, 7, 8)],
    )
    precipitation_df = warehouse.weather.read().filter("datatype = 'PRCP'")
    assert_rows(
        precipitation_df.select("day", "count"), [(b.january(6), 6), (b.january(7), 7)]
    )


def test_regular_files_are_ingested_once_and_left_in_place(spark, warehouse, landing):
    source_file = Path(landing.folder, "2020", "_late", "parsed_events.tsv")
    source_file.parent.mkdir(parents=True)
    source_file.write_text(content := f"{b.event_line()}\ntoo short\n")
    source_file.with_suffix(".tsv.tmp").write_text(content)
    job = events.ingest(stream_lines(spark, landing.folder), warehouse)
    catch_up(job)
    catch_up(job)
    relative_path = "2020/_late/parsed_events.tsv"
    assert_rows(
        warehouse.events.read().select("path", "day"),
        [(relative_path, date(2020, 1, 6))],
    )
    assert_rows(
        events.quarantine_table(warehouse).read(),
        [(relative_path, "field_count", "too short")],
    )
    assert source_file.read_text() == content


@pytest.mark.parametrize(
    "name", ["live/page_landings", "live/weather_pending", "live/weather_offers"]
)
def test_read_batch_days_prunes_log_partitions(spark, warehouse, name):
    table = warehouse.tables[name]
    days = [date(2020, 1, 6), date(2020, 1, 7)]
    table.append(
        b.create_df(spark, table.schema, [{table.partition_by: day} for day in days])
    )
    pruned_df = read_batch_days(
        b.create_df(spark, "day date", [days[:1]]), table, table.partition_by
    )
    assert pruned_df.count() == 1 and re.search(
        r"PartitionFilters: \[[^]]*2020-01-06", get_executed_plan(pruned_df)
    )


def test_batch_cleans_up_scratch_space(spark, warehouse, landing):
    job = profiles.upsert_profile_responses(
        landing.stream("profile_responses"), warehouse
    )
    paths_before = set(Path(get_checkpoint_dir(spark)).glob("*/*"))
    land_and_process(
        job, landing, "profile_responses", [(1, "user1", "1", 404, None, b.january(1))]
    )
    assert (
        set(Path(get_checkpoint_dir(spark)).glob("*/*")) <= paths_before
        and warehouse.users.read().count() == 1
    )
