"""The weather service's catalog of countries and cities, with schema ``(category, id, name, mindate, maxdate)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.dates import parse_iso_timestamp
from raincheck.functions.documents import parse_strict_json
from raincheck.functions.places import strip_city_suffix, country_code
from raincheck.operators.pages import decode_pages, deduplicate_pages
from raincheck.primitives.rows import with_computed

# Category codes used by the catalog.
COUNTRIES = "CNTRY"
CITIES = "CITY"

_RECORD_FORMAT = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'+00:00'",
    "ignoreNullFields": "false",
}


def _to_typed_catalog(records: DataFrame) -> DataFrame:
    date_cols = (
        parse_iso_timestamp(f"record.{field}").alias(field)
        for field in ("mindate", "maxdate")
    )
    return records.select("category", "record.id", "record.name", *date_cols)


def from_records(records: DataFrame) -> DataFrame:
    """Parse ``(category, jsonrecord)`` rows into the typed catalog, dropping records that are not JSON objects."""
    parsed = with_computed(
        records, "record", parse_strict_json("jsonrecord", schemas.CATALOG_RECORD)
    )
    return _to_typed_catalog(parsed.filter("record IS NOT NULL"))


def to_records(catalog: DataFrame) -> DataFrame:
    """Serialize the catalog to ``(category, jsonrecord)`` rows in the catalog file format."""
    json_record = F.to_json(
        F.struct("mindate", "maxdate", "name", "id"), _RECORD_FORMAT
    )
    return catalog.select("category", json_record.alias("jsonrecord"))


def replace_line_breaks(records: DataFrame) -> DataFrame:
    """Replace line breaks with tabs. JSON treats both as whitespace between tokens and as invalid inside strings."""
    return records.withColumn("jsonrecord", F.translate("jsonrecord", "\r\n", "\t\t"))


def decode_catalog_pages(pages: DataFrame) -> DataFrame:
    """Parse the raw pages of the country and city categories."""
    return decode_pages(
        pages.filter(F.col("category").isin(COUNTRIES, CITIES)), schemas.CATALOG_RECORD
    )


def from_pages(decoded_pages: DataFrame) -> DataFrame:
    """Build the typed catalog from the decoded pages of a download."""
    return _to_typed_catalog(
        deduplicate_pages(decoded_pages, ["category"]).selectExpr(
            "category", "explode(results) AS record"
        )
    )


def with_match_key(catalog: DataFrame) -> DataFrame:
    """Add ``match_key``, the join key for geocoded short names: a country code or a city name without its suffix."""
    match_key = F.when(F.col("category") == COUNTRIES, country_code("id")).otherwise(
        strip_city_suffix("name")
    )
    return catalog.withColumn("match_key", match_key)


def deduplicate_places(catalog: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate records by ``keys``, keeping the minimum name and the widest period, cast to dates."""
    return (
        catalog.filter("id IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.expr("min(name) AS name"),
            F.expr("date(min(mindate)) AS mindate"),
            F.expr("date(max(maxdate)) AS maxdate"),
        )
    )


def diff_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return places that were added, removed or renamed in the new catalog, or whose date range changed."""
    old_places, new_places = (
        deduplicate_places(catalog, "category", "id").selectExpr(
            "category", "id", f"struct(name, mindate, maxdate) AS {side}"
        )
        for catalog, side in ((old, "old"), (new, "new"))
    )
    change_expr = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                     WHEN old.name IS DISTINCT FROM new.name THEN 'renamed' ELSE 'period' END AS change"""
    diff_cols = (
        f"{side}.{field} AS {side}_{field}"
        for field in ("name", "mindate", "maxdate")
        for side in ("old", "new")
    )
    joined = old_places.join(new_places, ["category", "id"], "full")
    return joined.filter("old IS DISTINCT FROM new").selectExpr(
        "category", "id", change_expr, *diff_cols
    )
