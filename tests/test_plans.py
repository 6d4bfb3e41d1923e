"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date
from decimal import Decimal

import pytest

from raincheck import queries, schemas
from raincheck.functions.dates import DayRange
from raincheck.operators import events, profiles, report, weather
from raincheck.plans import jobs
from raincheck.plans.dataset import Dataset
from raincheck.primitives.rows import checksum
from raincheck.sources.tables import Table
from tests import builders as b
from tests.support import assert_rows, get_executed_plan, settings

ONE_DAY = DayRange(date(2020, 1, 6), date(2020, 1, 6))


def test_daily_activity_prunes_columns_and_aggregates_before_joining(
    spark, odd, at_scale
):
    plan = get_executed_plan(
        queries.activity.daily_geo_activity(spark, odd, days=ONE_DAY)
    )
    assert "ReadSchema: struct<userid:string,createdat:timestamp_ntz>" in plan
    assert "GreaterThanOrEqual(createdat" in plan
    plan_above_scan = plan[: plan.index("FileScan parquet [userid")]
    assert not re.search(
        "Join|Exchange", plan_above_scan[plan_above_scan.rindex("partial_count") :]
    )


def test_event_reads_prune_day_partitions(spark, odd, warehouse):
    warehouse.events.seed(events.with_day(Dataset(spark, odd).events()))
    plan = get_executed_plan(
        events.filter_by_day_range(warehouse.events.read(), ONE_DAY)
    )
    assert re.search(r"PartitionFilters: \[[^]]*day#\d+ >= 2020-01-06", plan)


def test_weather_insert_prunes_partitions_to_incoming_days(spark, warehouse, at_scale):
    def build_rain_rows(*days: int) -> list[tuple]:
        return b.weather_rows([("P", b.january(day), "PRCP", 1.0, 3) for day in days])

    warehouse.weather.seed(
        b.create_df(spark, schemas.LOCATION_WEATHER, build_rain_rows(5, 6))
    )
    existing_df = warehouse.weather.read()
    inserts_df = weather.build_insert_rows(
        b.create_df(spark, schemas.LOCATION_WEATHER, build_rain_rows(6, 7)).drop("id"),
        existing_df,
        2,
        "count",
    )
    assert_rows(existing_df, build_rain_rows(5, 6))
    assert_rows(inserts_df.selectExpr("day", "id > 2"), [(b.january(7), True)])
    assert re.search(
        r"PartitionFilters: \[[^]]*2020-01-06", get_executed_plan(inserts_df)
    )


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_event_deduplication_uses_semi_join_only_for_broadcastable_batches(
    spark, tmp_path, threshold
):
    def write_and_read(name: str, *rows: dict):
        b.write_file(tmp_path / name / "part.parquet", schemas.EVENTS, rows)
        return spark.read.parquet(str(tmp_path / name))

    jan_6 = b.january(6)
    existing_df = write_and_read(
        "seen",
        b.event(1, "1", jan_6),
        b.event(2, None, None),
        b.event(3, "3", jan_6),
        {"id": 4},
    )
    duplicates = [b.event(5, "1", jan_6), b.event(6, None, None), {"id": 7}]
    new_rows = [
        b.event(8, "1", jan_6, forkid=""),
        b.event(8, "2", None),
        b.event(9, "2", None),
        b.event(9, "2", None),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        new_df = events.get_new_events(
            write_and_read("batch", *duplicates, *new_rows), existing_df
        )
        assert_rows(
            new_df.select("id", "userid", "forkid"), [(8, "1", ""), (8, "2", None)]
        )
        plan = get_executed_plan(new_df)
        assert events.get_new_events(write_and_read("nothing"), existing_df).isEmpty()
    if threshold == "-1":
        assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
            2,
            1,
            0,
        )
    else:
        assert re.search("BroadcastHashJoin .*LeftSemi", plan)


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    n_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), n_read


def test_report_computes_ranks_and_location_totals_in_one_scan(spark, at_scale):
    one, two = Decimal("1.00"), Decimal("2.00")
    rain = [("A", one), ("A", one), ("A", None), ("B", two), (None, one)]
    non_rain = [
        ("A", "TAVG", one),
        ("A", "TAVG", None),
        ("A", None, two),
        ("C", "TAVG", one),
        (None, None, None),
    ]
    readings = [(name, "PRCP", value) for name, value in rain] + non_rain
    rows = [
        {"id": 1, "location_name": name, "datatype": datatype, "value": value}
        for name, datatype, value in readings
    ]
    weather_df, n_read = with_read_counter(
        b.create_df(spark, schemas.LOCATION_WEATHER, rows)
    )
    assert_rows(
        report.rank_distinct_measurements(weather_df).select(
            "location_name", "measurement", "n_rows", "location_count", "report_rank"
        ),
        [
            (None, one, 1, None, 1),
            ("A", one, 2, 6, 2),
            ("A", None, 1, 6, 4),
            ("B", two, 1, 1, 5),
        ],
    )
    assert n_read.value == len(rows)
    assert report.rank_distinct_measurements(
        b.create_df(spark, schemas.LOCATION_WEATHER, [])
    ).isEmpty()


def test_apply_results_scans_users_once_by_id_and_once_by_login(spark, at_scale):
    rows = [b.user(1), b.user(1), b.user(2, login=None), b.user(3)]
    users, n_read = with_read_counter(b.create_df(spark, schemas.USERS, rows))
    id_login_pairs = [
        (1, "renamed"),
        (2, "free"),
        (4, "user3"),
        (5, "new"),
        (6, "new"),
        (7, "new"),
        (8, None),
        (None, "none"),
    ]
    results = [
        (seq, user_id, login, "Aldby", 200)
        for seq, (user_id, login) in enumerate(id_login_pairs)
    ]
    schema = "seq bigint, id bigint, login string, location string, code int, reject_reason string, username string"
    changes = profiles.apply_results(
        users,
        b.create_df(spark, schema, results),
        b.create_df(spark, "id bigint", [(5,)]),
    )
    assert_rows(
        changes.rows.select("id", "login"),
        [(1, "user1"), (1, "user1"), (6, "new"), (8, None)],
    )
    assert_rows(changes.rejects.select("id"), [(2,), (4,), (5,), (7,), (None,)])
    assert n_read.value == 2 * len(rows)
    assert profiles.apply_results(users, b.create_df(spark, schema, [])).rows.isEmpty()


def test_duplicate_pages_are_dropped_before_the_shuffle(spark, odd):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(Dataset(spark, odd).readings())
    )


@pytest.mark.parametrize(
    ("name", "n_documents"),
    [("daily_geo_activity", 2), ("first_page_loss", 1), ("city_geocodes", 1)],
)
def test_json_is_parsed_once_without_python_udfs(spark, odd, name, n_documents):
    plan = get_executed_plan(queries.by_name()[name](spark, odd))
    assert plan.count("from_json(") == n_documents
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "nearest_city_match",
        "fuzzy_location_match",
        "pending_weather",
        "language_mix_by_country",
    ],
)
def test_lookups_use_equi_joins_without_broadcast(spark, odd, at_scale, name):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast",
        get_executed_plan(queries.by_name()[name](spark, odd)),
    )


@pytest.mark.parametrize(
    "name", ["measurement_pages_flatten", "station_daily_summary", "station_outliers"]
)
def test_unskewed_measurement_pages_are_shuffled_once(spark, odd, name):
    assert get_executed_plan(queries.by_name()[name](spark, odd)).count("Exchange") == 1
