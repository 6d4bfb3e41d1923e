"""Schemas of the input tables, the warehouse tables and their embedded JSON documents."""

EVENT_FIELDS = (
    "type string, repoid string, reponame string, userid string, username string, repolanguage string, "
    "forkid string, forkname string, createdat timestamp_ntz"
)
EVENTS = f"id bigint, {EVENT_FIELDS}"
EVENT_FILE = (
    "type string, createdat timestamp_ntz, repoid string, reponame string, userid string, username string, "
    "repolanguage string, forkid string, forkname string"
)
EVENT_LINES = "path string, line_no bigint, line string"
USERS = (
    "id bigint, login string, name string, company string, location string, bio string, email string, "
    "blog string, type string, followers int, following int, created timestamp_ntz, modified timestamp_ntz, "
    "fetched timestamp_ntz, statuscode int"
)
LOCATIONS = "location string, fetched timestamp_ntz, data string, city string, state string, country string"
CATALOG_RECORDS = "jsonrecord string"
COUNTRY_CODES = "iso string, fips string"
PROFILE_RESPONSES = "seq bigint, username string, userid string, http_status int, body string, fetched timestamp_ntz"
CATALOG_PAGES = "seq bigint, category string, page_offset int, body string"
MEASUREMENT_PAGES = (
    "seq bigint, location_id string, day timestamp_ntz, page_offset int, body string"
)
LOCATION_WEATHER = (
    "id bigint, datatype string, day timestamp_ntz, value decimal(7,2), location_name string, "
    "location_id string, count int"
)

INPUT_TABLES = {
    "gh_events": EVENTS,
    "event_lines": EVENT_LINES,
    "users": USERS,
    "locations": LOCATIONS,
    "country_records": CATALOG_RECORDS,
    "city_records": CATALOG_RECORDS,
    "country_codes": COUNTRY_CODES,
    "profile_responses": PROFILE_RESPONSES,
    "catalog_pages": CATALOG_PAGES,
    "measurement_pages": MEASUREMENT_PAGES,
    "location_weather": LOCATION_WEATHER,
}

# Maximum length, in characters, of string columns in the warehouse tables.
TEXT_LIMITS = {
    "gh_events": {
        "type": 50,
        "repoid": 100,
        "reponame": 250,
        "userid": 100,
        "username": 250,
        "repolanguage": 50,
        "forkid": 100,
        "forkname": 250,
    },
    "users": {"login": 200},
    "location_weather": {"datatype": 10, "location_name": 100, "location_id": 20},
}

ADDRESS_COMPONENTS = (
    "array<struct<long_name: string, short_name: string, types: array<string>>>"
)
GEOCODER_RESPONSE = (
    f"array<struct<address_components: {ADDRESS_COMPONENTS}, "
    "geometry: struct<location: struct<lat: double, lng: double>>>>"
)
PROFILE_BODY = "struct<id: bigint, login: string, location: string>"
CATALOG_RECORD = "struct<mindate: string, maxdate: string, name: string, id: string>"
READING = "struct<date: string, datatype: string, station: string, value: double>"
PAGE_METADATA = "struct<resultset: struct<offset: int, count: int, limit: int>>"

# Warehouse-only tables. Stored events also record their source file and are partitioned by day.
STORED_EVENTS = f"{EVENTS}, path string, day date"
LOADED_FILES = "path string, n_events bigint, last_id bigint, content decimal(38,0), streamed boolean"
CATALOG_FILES = "jsonrecord string, category string"
PLACE_MAPPING = (
    "kind string, n_id string, n_name string, profile_location string, shortname string, "
    f"components {ADDRESS_COMPONENTS}"
)
PRECIPITATION_REPORT = (
    "day timestamp_ntz, weekday int, datatype string, measurement decimal(7,2), location_id string, "
    "location_name string, commit_count int, location_count bigint, report_rank bigint"
)
FILE_REJECTS = "path string, reason string, n_lines bigint, example string"
PROFILE_REJECTS = "seq bigint, reason string, id bigint, name string, n_results bigint"
PAGE_REJECTS = "seq bigint, reason string, detail string"

# Tables written by the streaming jobs.
LINE_REJECTS = "path string, reason string, line string"
UNIQUE_EVENTS = f"{EVENTS}, day date"
PLACE_COUNTS = "day date, location_id string, location_name string, count bigint"
COUNTS_WITH_RAIN = (
    "day date, location_id string, count bigint, answer_seq bigint, prcp double"
)
PROFILE_REQUESTS = (
    "username string, event_id bigint, userid string, createdat timestamp_ntz"
)
PROFILE_RESULTS = (
    "seq bigint, id bigint, login string, location string, code int, reject_reason string, username string, "
    "fetched timestamp_ntz"
)
WEATHER_CANDIDATES = (
    "seq bigint, activity_day date, reading double, datatype string, day timestamp_ntz, value decimal(7,2), "
    "location_name string, location_id string, count int"
)
PAGE_LANDINGS = "seq bigint, location_id string, day date, page_offset int, readable boolean, total int, page_size int"
DOWNLOAD_STATUS = (
    "location_id string, day date, n_landings bigint, n_unreadable bigint, pages_needed int, pages_landed int, "
    "complete boolean"
)


def column_names(schema: str) -> list[str]:
    """Return the column names of one of the flat schemas above, in order."""
    return [column.split()[0] for column in schema.split(", ")]
