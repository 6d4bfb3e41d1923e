"""Edge-case tests for column expressions. The malformed strings are synthetic test data."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from raincheck.functions import dates, documents, geo, numbers, places, text
from raincheck.functions.delimited import has_unclosed_quote, split_fields, unquote
from tests.builders import create_df
from tests.support import settings


def evaluate(spark, expression, values, data_type="string") -> list:
    df = create_df(spark, f"i int, x {data_type}", enumerate(values)).select(
        "i", expression.alias("y")
    )
    return df.toArrow().sort_by("i")["y"].to_pylist()


def check(spark, expression, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_parse_iso_timestamp_preserves_wall_clock_time(spark):
    cases = {
        "2020-01-06T10:11:12Z": datetime(2020, 1, 6, 10, 11, 12),
        "2020-01-06 10:11:12.5-08:00": datetime(2020, 1, 6, 10, 11, 12, 500000),
        "1500-02-28": datetime(1500, 2, 28),
        **dict.fromkeys(
            [
                None,
                "",
                "2020",
                "10:11",
                " 2020-01-06",
                "2020-01-06\n",
                "2020-02-30",
                "2020-01-06T24:00:00",
            ]
        ),
    }
    check(spark, dates.parse_iso_timestamp("x"), cases)
    check(
        spark, dates.parse_iso_timestamp("x", time_required=True), {"2020-01-06": None}
    )


def test_day_ranges_are_inclusive_and_may_be_unbounded(spark):
    days = [date(2020, 1, 4), date(2020, 1, 5), date(2020, 1, 6), None]
    assert evaluate(
        spark, dates.DayRange(days[1], days[1]).covers("x"), days, "date"
    ) == [False, True, False, False]
    assert evaluate(spark, dates.DayRange(first=days[1]).covers("x"), days, "date") == [
        False,
        True,
        True,
        False,
    ]
    assert evaluate(spark, dates.weekday("x"), days, "date") == [6, 0, 1, None]


def test_date_sequence_is_null_for_reversed_range(spark):
    ranges = [
        {"a": date(2020, 2, 28), "b": date(2020, 3, 1)},
        {"a": date(2020, 3, 1), "b": date(2020, 2, 28)},
    ]
    n_days = F.array_size(dates.date_sequence("x.a", "x.b"))
    assert evaluate(spark, n_days, ranges, "struct<a: date, b: date>") == [3, None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_hour_and_date_conversions_ignore_session_time_zone(spark, zone):
    times = [
        datetime(2020, 3, 8, 2, 30),
        datetime(2020, 3, 8, 23, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 10),
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        df = create_df(spark, "x timestamp_ntz", zip(times))
        df = df.withColumns(
            {"hour": dates.to_epoch_hour("x"), "instant": dates.to_utc_instant("x")}
        )
        for time, hour, day in df.select(
            "x", dates.from_epoch_hour("hour"), dates.to_utc_date("instant")
        ).collect():
            assert (hour, day) == (
                time.replace(minute=0, second=0, microsecond=0),
                time.date(),
            )


def test_parse_strict_json_requires_single_complete_object(spark):
    malformed = [
        None,
        "",
        "null",
        "7",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{}',
        "{},{}",
        '{"a": 1}]',
        '[{"a": 1}]',
        "{'a': 1}",
    ]
    malformed += [
        '{"a":1}],"x":[1',
        '{"a":1},null],"x":[1',
        '{"a":1},null],"closed":true}',
    ]
    cases = {
        '{"a": 2, "other": [null]}': {"a": 2, "b": None},
        ' {"a": 1, "other": [1]}\n': {"a": 1, "b": None},
        "{}": {"a": None, "b": None},
        '{"a": "one", "b": "\\u00e9"}': {"a": None, "b": "é"},
        **dict.fromkeys([*malformed, '{"a": NaN}', '{"a": 1,}']),
    }
    check(spark, documents.parse_strict_json("x", "struct<a: int, b: string>"), cases)


def test_parse_strict_json_rejects_object_for_array_schema(spark):
    check(
        spark,
        documents.parse_strict_json("x", "array<struct<a: int>>"),
        {'{"a": 1}': None, "[]": [], "[{}]": [{"a": None}]},
    )


def test_canonical_json_matches_iff_values_are_equal(spark):
    groups = [
        ['{"a":1,"b":"é"}', '{ "b" : "\\u00e9",\n"a" : 1.0 }', '{"a":10e-1,"b":"é"}'],
        ["[100, 0.000000015]", "[1E2, 1.5e-8]", "[100.00,15E-9]"],
        ["[0]", "[-0.0]", "[0e5]", "[-0]"],
        ["[-0.5]", "[-5e-1]"],
        ["[1,2]"],
        ["[2,1]"],
        ['["1"]'],
        ['["1.0"]'],
        ['["a\\"1"]', '["a\\u00221"]'],
        ["9007199254740993", "9007199254740993.0"],
        ["9007199254740992"],
        ["[1000000000000000]", "[1e15]", "[0.1E+16]"],
        ["[0.1]"],
        ["[0.10000000000000000001]"],
        ['[[0, "1e-1"]]'],
        ["null", " null "],
        ['"null"'],
    ]
    json_strings = [variant for group in groups for variant in group]
    canonical = dict(
        zip(
            json_strings,
            evaluate(spark, documents.canonicalize_json("x"), json_strings),
        )
    )
    assert all(len({canonical[variant] for variant in group}) == 1 for group in groups)
    assert len(set(canonical.values()) - {None}) == len(groups)
    check(
        spark,
        documents.canonicalize_json("x"),
        dict.fromkeys([None, "", "[1", "[1] 2", "[01]", "{}}", "words", '1,"c":2']),
    )


def test_quoting_preserves_tabs_and_distinguishes_empty_from_null(spark):
    line = 'a\\\t\t""\t"b\tc"\t"say ""hi"""\t x \tin"ner\t"part\t'
    fields = evaluate(spark, split_fields("x"), [line])[0]
    assert evaluate(spark, unquote("x"), fields) == [
        "a\\",
        None,
        "",
        "b\tc",
        'say "hi"',
        " x ",
        "inner\tpart",
        None,
    ]
    check(spark, has_unclosed_quote("x"), {line: False, 'a\t"b""': True, "": False})


def test_long_quoted_fields_are_not_truncated(spark):
    field = '"' + 'x""\t' * 200_000 + '"'
    assert evaluate(spark, F.size(split_fields("x")), [f"{field}\t{field}"]) == [2]
    assert evaluate(spark, F.length(unquote("x")), [field]) == [600_000]


def test_extracts_catalog_join_keys(spark):
    check(
        spark,
        places.strip_city_suffix("x"),
        {"Aldby, ST AA": "Aldby", "A,B, C, D": "A,B", "Aldby": "", None: None},
    )
    check(
        spark,
        places.country_code("x"),
        {"FIPS:K7": "K7", "CITY:K70000123": "K7", "X": "", None: None},
    )


def test_stored_values_round_half_away_from_zero(spark):
    cases = {
        1.005: Decimal("1.01"),
        -0.125: Decimal("-0.13"),
        99999.994: Decimal("99999.99"),
        99999.995: None,
    }
    check(spark, numbers.to_stored_value("x"), cases, "double")
    check(
        spark,
        numbers.overflows("x"),
        {99999.995: True, float("inf"): True, 1.0: False, None: False},
        "double",
    )


def test_solar_offsets_round_half_away_from_zero(spark):
    check(
        spark,
        geo.solar_offset_hours("x"),
        {7.5: 1, -7.5: -1, 7.4: 0, 180.0: 12},
        "double",
    )


def test_text_normalization(spark):
    check(
        spark,
        text.normal_form("x"),
        {" E\u0301LAN,\t\r\nAA ": "élan, aa", "a\u00a0b": "a\u00a0b", None: None},
    )
    check(
        spark,
        text.normalize_words("x"),
        {"<b>Élan</b> / d'Orm 🌧": "elan d orm", "...": ""},
    )
