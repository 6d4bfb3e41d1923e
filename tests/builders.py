"""Builders for small test inputs. All names, places and texts in the tests are synthetic."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from raincheck import schemas
from raincheck.functions.places import COUNTRY, LOCALITY, STATE


def _to_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def create_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing columns default to null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_file(path: Path, schema: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_inputs(input_dir: Path, **tables) -> str:
    """Write all input tables, leaving unspecified ones empty, and return the directory. Requires an active session."""
    for name, schema in schemas.INPUT_TABLES.items():
        write_file(input_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(input_dir)


def january(day: int, hour: float = 0) -> datetime:
    return datetime(2020, 1, 1) + timedelta(days=day - 1, hours=hour)


def event(
    event_id: int, userid: str | None, createdat: datetime | None, **fields
) -> dict:
    author = {"userid": userid, "username": f"user{userid}"}
    return (
        {"id": event_id, "type": "PushEvent", "createdat": createdat} | author | fields
    )


def event_line(
    userid: str = "1", time: str = "2020-01-06T10:00:00Z", reponame: str = "a/b"
) -> str:
    return "\t".join(
        ["PushEvent", time, "10", reponame, userid, f"user{userid}", "", "", ""]
    )


def user(
    user_id: int, location: str | None = None, statuscode: int | None = 200, **fields
) -> dict:
    return {
        "id": user_id,
        "login": f"user{user_id}",
        "location": location,
        "statuscode": statuscode,
    } | fields


def component(name: str | None, *types: str) -> dict:
    return {"long_name": name, "short_name": name, "types": list(types)}


def geocoded(location: str, *components: dict, point: tuple | None = None) -> dict:
    result = {"address_components": components}
    if point:
        result["geometry"] = {"location": {"lat": point[0], "lng": point[1]}}
    return {"location": location, "data": json.dumps([result])}


def city(
    location: str,
    name: str,
    state: str = "ST",
    country: str = "AA",
    point: tuple | None = None,
) -> dict:
    return geocoded(
        location,
        component(name, LOCALITY),
        component(state, STATE),
        component(country, COUNTRY),
        point=point,
    )


def record(place_id: str | None, name: str | None, **dates) -> tuple:
    return (json.dumps({"id": place_id, "name": name} | dates),)


def reading(
    datatype: str | None,
    value: float | None,
    day: datetime | None,
    station: str | None = "S1",
) -> dict:
    return {
        "date": day and day.isoformat(),
        "datatype": datatype,
        "station": station,
        "value": value,
    }


def page_body(
    results: list | None, count: int | None = None, limit: int | None = 25
) -> str:
    total = len(results or []) if count is None else count
    return json.dumps(
        {
            "metadata": {"resultset": {"offset": 1, "count": total, "limit": limit}},
            "results": results,
        }
    )


def profile_body(user_id: int | None, login: str | None, location: str | None) -> str:
    return json.dumps({"id": user_id, "login": login, "location": location})


def weather_rows(rows) -> list[tuple]:
    """Build weather table rows from ``(location_id, day, datatype, value, count)`` tuples."""
    return [
        (
            i,
            datatype,
            day,
            None if value is None else Decimal(f"{value:.2f}"),
            location_id,
            location_id,
            int(count),
        )
        for i, (location_id, day, datatype, value, count) in enumerate(rows, 1)
    ]
