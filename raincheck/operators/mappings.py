"""Map profile locations to catalog places.

A mapping contains both countries and cities, with schema ``(kind, n_id, n_name, profile_location, shortname,
components)``. Columns prefixed with ``n_`` come from the catalog and the others from the geocoder.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raincheck.operators.catalog import COUNTRIES, with_match_key
from raincheck.primitives.skew import salted_join
from raincheck.sources.scratch import checkpoint

MAPPING_COLUMNS = [
    "kind",
    "n_id",
    "n_name",
    "profile_location",
    "shortname",
    "components",
]


def build_catalog_keys(
    catalog: DataFrame, crosswalk: DataFrame | None = None
) -> DataFrame:
    """Build the ``shortname`` join key for each place. Cities may share a key; each country code keeps its minimum ID.

    The geocoder and catalog use different country code systems. Codes are compared as is, unless an ``(iso, fips)``
    crosswalk is provided to translate them.
    """
    keyed_catalog = with_match_key(catalog).filter(
        "id IS NOT NULL AND match_key IS NOT NULL"
    )
    keys = (
        keyed_catalog.selectExpr(
            f"if(category = '{COUNTRIES}', 'country', 'city') AS kind",
            "match_key AS n_name",
            "id",
        )
        .groupBy("kind", "n_name", F.expr("if(kind = 'city', id, NULL)"))
        .agg(F.min("id").alias("n_id"))
        .selectExpr("kind", "n_name AS shortname", "n_name", "n_id")
    )
    if crosswalk is None:
        return keys
    countries = keys.filter("kind = 'country'").join(
        crosswalk, F.col("n_name") == F.col("fips")
    )
    return keys.filter("kind = 'city'").unionByName(
        countries.selectExpr("kind", "iso AS shortname", "n_name", "n_id")
    )


def _get_match_candidates(geocodes: DataFrame) -> DataFrame:
    kind_expr = "explode(array_compact(array(if(country_like, 'country', NULL), if(city_like, 'city', NULL)))) AS kind"
    return geocodes.selectExpr(
        kind_expr, "shortname", "location AS profile_location", "components"
    )


def _select_min_spelling(df: DataFrame, *keys: str) -> DataFrame:
    value_cols = [
        column for column in df.columns if column not in (*keys, "profile_location")
    ]
    return df.groupBy(*keys).agg(
        F.expr("min(profile_location) AS profile_location"),
        *(
            F.expr(f"min_by({column}, profile_location) AS {column}")
            for column in value_cols
        ),
    )


def deduplicate_mapping(matches: DataFrame) -> DataFrame:
    """Deduplicate a mapping by place, keeping the lexicographically smallest profile location."""
    return _select_min_spelling(matches, "kind", "n_id").select(MAPPING_COLUMNS)


def place_mapping(
    geocodes: DataFrame, catalog: DataFrame, crosswalk: DataFrame | None = None
) -> DataFrame:
    """Build a mapping with one spelling per place. Spellings are deduplicated before the join to avoid fan-out."""
    spellings = _select_min_spelling(
        _get_match_candidates(geocodes), "kind", "shortname"
    )
    return deduplicate_mapping(
        spellings.join(build_catalog_keys(catalog, crosswalk), ["kind", "shortname"])
    )


def all_spellings_mapping(
    geocodes: DataFrame, catalog: DataFrame, crosswalk: DataFrame | None = None
) -> DataFrame:
    """Build a mapping with every profile location that matches a place."""
    candidates = _get_match_candidates(geocodes)
    keys = build_catalog_keys(catalog, crosswalk)
    matches = salted_join(
        candidates,
        keys,
        ["kind", "shortname"],
        spread_by=["profile_location"],
        costly=True,
    )
    return matches.select(MAPPING_COLUMNS)


def places_by_text(mapping: DataFrame) -> DataFrame:
    """Return all matching cities for each ``profile_location``, or its country if no city matches."""
    location_window = Window.partitionBy("profile_location")
    places = mapping.select(
        "profile_location",
        F.expr("n_id AS location_id"),
        F.expr("if(kind = 'city', n_name, shortname) AS location_name"),
        F.expr("max(if(kind = 'country', shortname, NULL))")
        .over(location_window)
        .alias("country"),
        F.expr("max(if(kind = 'country', n_id, NULL))")
        .over(location_window)
        .alias("country_nid"),
        F.expr("if(kind = 'city', n_name, NULL) AS city"),
        F.expr("if(kind = 'city', n_id, NULL) AS city_nid"),
        F.expr("max(kind = 'city')").over(location_window).alias("has_city"),
    )
    return places.filter("city_nid IS NOT NULL OR NOT has_city").drop("has_city")


def diff_mappings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each place in either mapping with its old and new profile location and the change type."""
    old_places = old.selectExpr("kind", "n_id", "profile_location AS old_location")
    new_places = new.selectExpr("kind", "n_id", "profile_location AS new_location")
    change_expr = """CASE WHEN old_location IS NULL THEN 'added' WHEN new_location IS NULL THEN 'removed'
                     WHEN old_location != new_location THEN 'changed' ELSE 'same' END AS change"""
    return old_places.join(new_places, ["kind", "n_id"], "full").selectExpr(
        "*", change_expr
    )


def with_match_flags(geocodes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``country_matched``, ``city_matched`` and ``matched`` to flag locations that match a catalog place."""
    kinds_by_name = (
        build_catalog_keys(catalog)
        .groupBy("shortname")
        .agg(F.collect_set("kind").alias("kinds"))
    )
    joined = salted_join(
        geocodes,
        kinds_by_name,
        ["shortname"],
        "left",
        spread_by=["location"],
        costly=True,
    )
    flag_exprs = (
        f"({kind}_like AND array_contains(kinds, '{kind}')) IS TRUE AS {kind}_matched"
        for kind in ("country", "city")
    )
    return joined.selectExpr(*geocodes.columns, *flag_exprs).selectExpr(
        "*", "country_matched OR city_matched AS matched"
    )


def get_match_status(geocodes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each location with its match flags.

    ``country_kept`` and ``city_kept`` indicate whether ``place_mapping`` selected it as a place's spelling.
    """
    geocodes = checkpoint(
        geocodes.select(
            "location",
            "n_results",
            "shortname",
            "components",
            "country_like",
            "city_like",
        )
    )
    selected_spellings = place_mapping(geocodes, catalog).groupBy(
        F.col("profile_location").alias("location")
    )
    selected_spellings = selected_spellings.agg(
        F.expr("max(kind = 'country') AS country_kept"),
        F.expr("max(kind = 'city') AS city_kept"),
    )
    return (
        with_match_flags(geocodes, catalog)
        .join(selected_spellings, "location", "left")
        .fillna(False, ["country_kept", "city_kept"])
    )
