"""A small random dataset with a high rate of edge-case values and key collisions.

All data is synthetic, and much of the text is intentionally malformed.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from raincheck.functions.places import COUNTRY, LOCALITY, MINOR_DIVISION, STATE
from tests.builders import (
    city,
    component,
    geocoded,
    january,
    page_body,
    profile_body,
    reading,
    record,
)

CODES = ["AA", "BB", "CC", "aa"]
TOWNS = ["Aldby", "aldby", "Élan", "Port Ash", "d'Orm", "AA", "", "Zed🌧"]
STATES = ["ST", "N W", "", None]
PLACE_IDS = [f"FIPS:{code}" for code in CODES[:3]] + [
    f"CITY:{code}00{i}" for code in CODES[:2] for i in range(4)
]
TEXTS = [
    f"{town}{suffix}"
    for town in [*TOWNS, "Élan", "ALDBY"]
    for suffix in ["", " ", ", AA", ",  AA", "y, AA", "\t"]
]
# These sort before all other texts, so the mappings keep them.
MAPPED_TEXTS = [f"\t\t{i}" for i in range(9)]
NAMES = [f"name{i}" for i in range(24)] + ["Name1", "NAME2", "7", " name3", "x" * 201]
USER_IDS = [*range(25), 2**40, -3]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>busy</html>",
    '{"results": [{"a',
    "{} and more",
    "{}{}",
    "{'id': 1}",
    "7",
]


def make_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    random = Random(seed)
    return {
        "gh_events": _make_events(random),
        "event_lines": _make_event_lines(random),
        "users": _make_users(random),
        "locations": _make_mapped_locations()
        + [_make_location(random, text) for text in random.sample(TEXTS, 42)],
        "country_records": _make_catalog_records(random, "FIPS"),
        "city_records": _make_catalog_records(random, "CITY"),
        "country_codes": list(zip(CODES, random.sample(["AA", "AA", "BB", None], 4))),
        "profile_responses": _make_profile_responses(random),
        "catalog_pages": _make_catalog_pages(random),
        "measurement_pages": _make_measurement_pages(random),
        "location_weather": _make_weather(random),
    }


def _with_duplicates(random: Random, rows: list) -> list:
    rows = rows + random.choices(rows, k=len(rows) // 8)
    return random.sample(rows, len(rows))


def _make_userid(random: Random) -> str | None:
    edge_case_ids = [None, "", "007", "7.0", "u7", " 7", "9" * 19, "900", "901"]
    return random.choice(
        random.choice(
            [
                ["1"],
                edge_case_ids,
                *[list(map(str, USER_IDS + list(range(100, 160))))] * 3,
            ]
        )
    )


def _time(random: Random) -> datetime:
    day = random.choice(
        [january(random.randint(4, 12))] * 5
        + [january(0), datetime(2020, 3, 8), datetime(2020, 3, 31)]
    )
    return day + timedelta(
        seconds=random.choice([0, 9000, 86399.5, 86400, random.randrange(86400)])
    )


def _make_events(random: Random) -> list:
    repo_ids = [None, "", *map(str, range(60))]
    rows = [
        (
            random.choice(["PushEvent"] * 4 + ["pushevent", None, "t" * 51]),
            random.choice(repo_ids),
            random.choice(["a/b", "", None, "🌧" * 250]),
            userid := _make_userid(random),
            random.choice([f"name{userid}"] * 30 + [None, "", random.choice(NAMES)]),
            random.choice(["Kelp", "kelp", "Brask", "", None]),
            random.choice([None] * 8 + [random.choice(repo_ids)]),
            None,
            random.choice([_time(random)] * 15 + [None]),
        )
        for _ in range(700)
    ]
    rows = _with_duplicates(random, rows)
    rows.sort(
        key=lambda row: (row[-1] or january(6))
        + timedelta(days=random.choice([0, 0, 0, 1, 5]))
    )
    ids = random.sample(
        [base + i for base in (-(2**50), 0, 2**21, 2**22, 2**45) for i in range(400)],
        len(rows),
    )
    return [(event_id, *row) for event_id, row in zip(sorted(ids), rows)]


def _make_event_lines(random: Random) -> list:
    times = [
        "2020-01-06T10:00:00Z",
        "2020-03-08 02:30:00",
        '"2020-01-07T23:59:59.25+05:30"',
        "2020-01-08T00:00:00-0800",
        "",
    ]
    texts = [
        "a/b",
        "",
        '""',
        '"a\tb"',
        '"say ""hi"""',
        "back\\slash\\",
        " padded ",
        "🌧" * 50,
        "\\N",
        '""""',
        "#x",
    ]

    def make_line(time: str, language: str = "Kelp") -> str:
        return "\t".join(
            [
                random.choice(texts),
                time,
                "1",
                random.choice(texts),
                _make_userid(random) or "",
                "name1",
                language,
                "",
                "",
            ]
        )

    bad_lines = [
        "",
        "only\ttwo",
        make_line(times[0]) + "\tmore",
        make_line(times[0]) + '"open',
        make_line(times[0], "l" * 51),
    ]
    bad_lines += [
        make_line(time)
        for time in [
            "2020-02-30T00:00:00",
            "2020-01-06",
            '""',
            "1578268800",
            "2020-01-06T25:00:00",
        ]
    ]
    bad_line_counts = {
        "parsed_events.tsv": 0,
        "a b/50%+[1]/é=1/parsed_events.tsv": 0,
        "_old/.x/parsed_events.tsv": 0,
        "bad/parsed_events.tsv": len(bad_lines),
        "worse/parsed_events.tsv": 1,
        "a/parsed_events.done.tsv": 1,
        "a/parsed_events.tsv.tmp": 0,
        "a/unparsed_events.tsv": 0,
    }
    rows = []
    for path, n_bad in bad_line_counts.items():
        lines = _with_duplicates(
            random,
            [make_line(random.choice(times)) for _ in range(16)]
            + random.sample(bad_lines, n_bad),
        )
        rows += [(path, line_number, text) for line_number, text in enumerate(lines, 1)]
    return random.sample(rows, len(rows))


def _make_users(random: Random) -> list:
    return [
        {
            "id": user_id,
            "login": f"name{user_id}" if user_id != 3 else "l" * 201,
            "bio": random.choice([None, "", "made up"]),
            "location": random.choice(
                [None, random.choice(TEXTS), *random.choices(MAPPED_TEXTS, k=2)]
            ),
            "statuscode": random.choice([200, 200, 500, 204, 404, None]),
        }
        for user_id in USER_IDS + list(range(100, 150))
    ]


def _make_mapped_locations() -> list:
    """Build geocoded locations for towns, a country, and a text that is both a country and a city."""
    towns = [
        city(text, name)
        for text, name in zip(
            MAPPED_TEXTS[2:], [town for town in TOWNS if town != "AA"]
        )
    ]
    return [
        geocoded(MAPPED_TEXTS[0], component("AA", COUNTRY, STATE)),
        geocoded(MAPPED_TEXTS[1], component("BB", COUNTRY)),
        *towns,
    ]


def _make_location(random: Random, text: str) -> dict:
    if random.random() < 0.15:
        return {
            "location": text,
            "data": random.choice(
                [
                    None,
                    "null",
                    "[]",
                    "[null]",
                    "[{}]",
                    '{"address_components": []}',
                    "[{",
                ]
            ),
        }
    town = component(random.choice(TOWNS), LOCALITY)
    state = component(random.choice(STATES), STATE)
    country = component(random.choice(CODES), COUNTRY, "political")
    components = random.choice(
        [[town, state, country]] * 6
        + [[country]] * 2
        + [
            [state, country],
            [town, component("L5", MINOR_DIVISION), state],
            [town, {"short_name": "untyped"}, None, state],
            [component("AA", COUNTRY, STATE)],
            [component(None, COUNTRY)],
            [],
        ]
    )
    lat, lng = random.choice(
        [(10.0, 179.9), (10.0, -179.9), (89.9, 7.5), (-40.0, -22.5)]
    )
    nearby = (lat + random.uniform(-0.1, 0.1), lng + random.uniform(-0.1, 0.1))
    return geocoded(
        text,
        *components,
        point=random.choice([None, (lat, None), (lat, lng), nearby, nearby, nearby]),
    )


def _make_catalog_records(random: Random, prefix: str) -> list:
    ids = [
        None,
        *(place_id for place_id in PLACE_IDS if place_id.startswith(prefix)),
        f"{prefix}:AA9",
        "X",
    ]
    dates = [
        "1763-01-01T00:00:00.000+00:00",
        "2020-01-08T23:00:00.000-05:00",
        "2020-01-20",
        "1500-02-28",
        "ongoing",
        None,
    ]
    suffixes = [", AA", ", ST AA", ", N W BB", ", Lower Side, ST BB", ",  AA", ""]
    rows = [
        record(
            place_id,
            random.choice(
                [random.choice(TOWNS) + random.choice(suffixes)] * 9 + [None]
            ),
            mindate=random.choice(dates),
            maxdate=random.choice(dates),
        )
        for place_id in ids + random.choices(ids, k=4)
    ]
    multiline_row = (json.dumps(json.loads(rows[1][0]), indent=1),)
    return _with_duplicates(
        random,
        [
            *rows,
            multiline_row,
            *((body,) for body in MALFORMED_BODIES if body is not None),
        ],
    )


def _make_profile_responses(random: Random) -> list:
    rows = []
    for seq in random.sample(range(1000), 260):
        user_id = random.choice([None, *USER_IDS, *range(900, 915), 1, 1, 1])
        login = random.choice(
            [None, "", *NAMES, *(f"new{i}" for i in range(12) for _ in range(3))]
        )
        body = profile_body(user_id, login, random.choice([None, "", " ", *TEXTS[:9]]))
        requested_id = _make_userid(random)
        status = random.choice([200] * 8 + [203, 404, 404, 403, None])
        response_body = random.choice([body] * 8 + [random.choice(MALFORMED_BODIES)])
        rows.append(
            (
                seq,
                f"name{requested_id}",
                requested_id,
                status,
                response_body,
                _time(random),
            )
        )
    return _with_duplicates(random, rows)


def _make_page_body(random: Random, results: list) -> str | None:
    body = page_body(
        results, random.choice([0, 3, 30, 60]), random.choice([25, 25, 25, 2, 0, None])
    )
    return random.choice(
        [body] * 8 + ["{}", page_body(None), random.choice(MALFORMED_BODIES)]
    )


def _make_catalog_pages(random: Random) -> list:
    rows = []
    for seq in range(16):
        category, prefix = random.choice(
            [("CNTRY", "FIPS"), ("CITY", "CITY"), ("CITY", "CITY"), ("ZIP", "CITY")]
        )
        records = [
            json.loads(text)
            for text, in _make_catalog_records(random, prefix)
            if text not in MALFORMED_BODIES
        ]
        rows.append(
            (
                seq,
                category,
                random.choice([1, 3, 26]),
                _make_page_body(random, [*records[:5], None]),
            )
        )
    return _with_duplicates(random, rows)


def _make_measurement_pages(random: Random) -> list:
    values = [
        None,
        0,
        0,
        1,
        0.995,
        1.005,
        -0.125,
        20.5,
        40,
        -17,
        99999.99,
        99999.994,
        99999.995,
        -1e9,
    ]
    rows = []
    for seq in random.sample(range(2000), 260):
        day = january(random.randint(4, 12))
        results = [
            reading(
                random.choice(
                    ["PRCP", "PRCP", "TAVG", "TAVG", "TAVG", "TMAX", "prcp", None]
                ),
                random.choice(values),
                random.choice(
                    [day] * 8 + [day - timedelta(1), day + timedelta(1), None]
                ),
                random.choice([None, *"ABCDEFGHI"]),
            )
            for _ in range(random.choice([0, 2, 9, 25]))
        ]
        rows.append(
            (
                seq,
                random.choice(PLACE_IDS),
                day,
                random.choice([1, 1, 1, 3, 26, 51]),
                _make_page_body(random, results),
            )
        )
    return _with_duplicates(random, rows)


def _make_weather(random: Random) -> list:
    rows = []
    for place_id in [*PLACE_IDS, "X", "p" * 21]:
        values = random.choice(
            [
                ["0"],
                [None],
                *[[None, "0", "0", "0.99", "1", "5", "20", "-0.1", "3.3"]] * 6,
            ]
        )
        counts = random.choice([[7], [0], *[[0, 1, 5, 6, 6, 9, 9, 18, 90]] * 6])
        names = random.choices([None, "n" * 101, "Élan", *TOWNS], k=2)
        for day in [*range(-45, 6), *random.sample(range(6, 12), 2)]:
            for datatype in ("PRCP", "TAVG"):
                if random.random() < 0.85:
                    value = random.choice(values)
                    name = random.choice(names)
                    count = random.choice(counts)
                    rows.append(
                        (
                            datatype,
                            january(day),
                            value and Decimal(value),
                            name,
                            place_id,
                            count,
                        )
                    )
    return [(i, *row) for i, row in enumerate(random.sample(rows, len(rows)))]
