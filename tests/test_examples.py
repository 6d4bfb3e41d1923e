"""Tests with hand-computed results for queries that are otherwise only checked against reference SQL."""

from datetime import date
from decimal import Decimal

from raincheck.queries import activity, catalog, effects, events, places
from tests import builders as b
from tests.support import assert_rows


def test_missing_pages_are_requested(spark, tmp_path):
    input_dir = b.write_inputs(
        tmp_path,
        catalog_pages=[
            (1, "CITY", 1, b.page_body([], count=51)),
            (2, "CITY", 26, "cut off"),
        ],
        measurement_pages=[
            (1, "P", b.january(6), 1, None),
            (2, "Q", b.january(6), 1, "{}"),
        ],
    )
    expected = [("catalog", "CITY", None, offset, 51, 25) for offset in (26, 51)]
    assert_rows(
        catalog.page_requests(spark, input_dir),
        [*expected, ("weather", "P", date(2020, 1, 6), 1, None, None)],
    )


def test_lateness_is_measured_against_previously_loaded_events(spark, tmp_path):
    times = [
        b.january(6, 23),
        b.january(7, 12),
        b.january(6, 12),
        b.january(6, 11),
        None,
    ]
    input_dir = b.write_inputs(
        tmp_path, gh_events=[b.event(10 * i, "1", time) for i, time in enumerate(times)]
    )
    expected = [(date(2020, 1, 6), 3, 2, 1, 25 * 3600), (date(2020, 1, 7), 1, 0, 0, 0)]
    assert_rows(events.late_events(spark, input_dir), expected)


def test_detects_each_catalog_change_type(spark, tmp_path):
    downloaded = [
        {"id": "same", "name": "A"},
        {"id": "renamed", "name": "B"},
        {"id": "added", "name": "A"},
    ]
    downloaded.append({"id": "period", "name": "A", "maxdate": "2020-01-01"})
    input_dir = b.write_inputs(
        tmp_path,
        city_records=[
            b.record(place_id, "A")
            for place_id in ("same", "renamed", "removed", "period")
        ],
        catalog_pages=[(1, "CITY", 1, b.page_body(downloaded))],
    )
    changes_df = catalog.catalog_changes(spark, input_dir).select("id", "change")
    assert_rows(
        changes_df,
        [(change, change) for change in ("added", "removed", "renamed", "period")],
    )


def test_same_name_cities_are_disambiguated_by_state_then_country(spark, tmp_path):
    names = {
        "CITY:XX1": "Aldby, S1 XX",
        "CITY:XX2": "Aldby, S2 XX",
        "CITY:YY1": "Aldby, S3 YY",
    }
    input_dir = b.write_inputs(
        tmp_path,
        locations=[
            b.city("a", "Aldby", "S2"),
            b.city("b", "Aldby", "S3"),
            b.city("c", "Aldby", "S1", "BB"),
        ],
        city_records=[b.record(*place) for place in names.items()],
        country_codes=[("AA", "XX")],
    )
    expected = [
        ("a", "CITY:XX2", "state", 3),
        ("b", "CITY:XX1", "country", 3),
        ("c", None, "none", 3),
    ]
    assert_rows(places.city_homonym_resolve(spark, input_dir), expected)


def test_activity_uses_user_location_as_of_event_time(spark, tmp_path):
    input_dir = b.write_inputs(
        tmp_path,
        gh_events=[b.event(day, "1", b.january(day)) for day in (5, 6, 8)],
        users=[b.user(1, "now")],
        locations=[b.city("now", "Aldby"), b.city("then", "Port Ash", country="BB")],
        profile_responses=[
            (
                day,
                "user1",
                "1",
                200,
                b.profile_body(1, "user1", location),
                b.january(day),
            )
            for day, location in ((6, "then"), (8, None))
        ],
    )
    expected = [(date(2020, 1, 5), "AA", 1, 0), (date(2020, 1, 6), "BB", 1, 1)]
    assert_rows(activity.activity_by_location_asof(spark, input_dir), expected)


def test_placeholders_and_missing_days_end_wet_spell(spark, tmp_path):
    rain_by_day = {1: 1, 2: 2.5, 3: 4, 4: None, 5: 9, 6: 9, 8: 9, 9: 0.99}
    weather = b.weather_rows(
        ("P", b.january(day), "PRCP", value, 10 * day)
        for day, value in rain_by_day.items()
    )
    spells_df = effects.wet_spells(
        spark, b.write_inputs(tmp_path, location_weather=weather)
    )
    assert_rows(
        spells_df,
        [("P", date(2020, 1, 1), date(2020, 1, 3), 3, Decimal("7.5"), 20.0, 90.0)],
    )


def test_session_ends_only_when_gap_exceeds_30_minutes(spark, tmp_path):
    hours = [23.25, 23.75, 24.25, 24.25, 24.7501]
    event_rows = [b.event(i, "1", b.january(6, hour)) for i, hour in enumerate(hours)]
    sessions_df = activity.work_sessions(
        spark, b.write_inputs(tmp_path, gh_events=event_rows, users=[b.user(1)])
    )
    assert_rows(
        sessions_df.select("session_start", "n_events"),
        [(b.january(6, 23.25), 4), (b.january(6, 24.7501), 1)],
    )
