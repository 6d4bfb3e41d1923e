"""Improve on exact name matching of profile locations using country and state, distance, and fallbacks.

These functions read ``geocodes`` several times, so callers should checkpoint it first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.functions.places import country_code
from raincheck.operators.activity import count_users_per_text
from raincheck.operators.catalog import CITIES, COUNTRIES, with_match_key
from raincheck.operators.geocodes import HAS_COORDINATES
from raincheck.operators.mappings import MAPPING_COLUMNS, build_catalog_keys
from raincheck.primitives.rows import first_per_group
from raincheck.primitives.skew import salted_join
from raincheck.primitives.spatial import cluster_points, find_nearest_within_radius
from raincheck.sources.scratch import checkpoint

NEAREST_CITY_KM = 50
METRO_LINK_KM = 10


def _build_country_id_lookup(
    catalog: DataFrame, crosswalk: DataFrame | None, code_col: str, id_col: str
) -> DataFrame:
    """Map each geocoder country code to one catalog ID. There are only a few hundred, so joins need no salting."""
    keys = build_catalog_keys(catalog.filter(F.col("category") == COUNTRIES), crosswalk)
    return keys.selectExpr(f"shortname AS {code_col}", f"n_id AS {id_col}")


def compare_code_systems(
    geocodes: DataFrame, catalog: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Compare the catalog IDs matched by literal code and via the crosswalk for each country-level location."""
    country_locations = geocodes.filter(
        "country_like AND shortname IS NOT NULL"
    ).selectExpr("location", "shortname AS iso")
    verdict_expr = """CASE WHEN literal_id = n_id THEN 'same' WHEN literal_id != n_id THEN 'corrected'
                      WHEN n_id IS NOT NULL THEN 'gained' WHEN literal_id IS NOT NULL THEN 'lost' ELSE 'none' END"""
    return (
        country_locations.join(
            _build_country_id_lookup(catalog, None, "iso", "literal_id"), "iso", "left"
        )
        .join(
            _build_country_id_lookup(catalog, crosswalk, "iso", "n_id"), "iso", "left"
        )
        .selectExpr(
            "location", "iso", "literal_id", "n_id", f"{verdict_expr} AS verdict"
        )
    )


def resolve_homonyms(
    geocodes: DataFrame, catalog: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Disambiguate cities that share a name using the location's state, falling back to its country.

    The catalog is pre-aggregated by name, country and state, so each location joins to at most one row per lookup
    instead of every city with that name.
    """
    cities = with_match_key(catalog).filter(
        (F.col("category") == CITIES) & F.col("id").isNotNull()
    )
    cities = checkpoint(
        cities.select(
            "id",
            "name",
            F.col("match_key").alias("shortname"),
            country_code("id").alias("fips"),
        )
    )
    candidate_counts = cities.groupBy("shortname").agg(
        F.count_distinct("id").cast("int").alias("n_candidates")
    )
    city_by_country = cities.groupBy("shortname", "fips").agg(
        F.min("id").alias("by_country")
    )
    city_by_state = (
        _explode_candidate_states(cities)
        .groupBy("shortname", "fips", "state")
        .agg(F.min("id").alias("by_state"))
    )

    city_locations = geocodes.filter("city_like").select(
        "location", F.struct("shortname", "country", "state").alias("address")
    )
    address_matches = (
        city_locations.select("address")
        .distinct()
        .select("address", "address.*")
        .join(candidate_counts, "shortname")
        .join(crosswalk, F.col("country") == F.col("iso"), "left")
        .join(city_by_country, ["shortname", "fips"], "left")
        .join(city_by_state, ["shortname", "fips", "state"], "left")
        .selectExpr(
            "address",
            "coalesce(by_state, by_country) AS n_id",
            "CASE WHEN by_state IS NOT NULL THEN 'state' WHEN by_country IS NOT NULL THEN 'country' ELSE 'none' END"
            " AS basis",
            "n_candidates",
        )
    )
    return salted_join(
        city_locations, address_matches, ["address"], spread_by=["location"]
    ).drop("address")


def _explode_candidate_states(cities: DataFrame) -> DataFrame:
    """Emit one row per city and candidate ``state``: any substring of its name between ``", "`` and a later space."""
    return (
        cities.selectExpr(
            "*", "explode(regexp_extract_all(name, '(?s), (?=(.*) )')) AS suffix"
        )
        .selectExpr(
            "*", "explode(sequence(1, size(split(suffix, ' ', -1)))) AS n_words"
        )
        .selectExpr(*cities.columns, "substring_index(suffix, ' ', n_words) AS state")
    )


def match_nearest_cities(
    geocodes: DataFrame, name_matches: DataFrame, radius_km: float = NEAREST_CITY_KM
) -> DataFrame:
    """Find the nearest city within ``radius_km`` for each location that has a state component.

    The catalog has no coordinates, so each city uses those of the lexicographically smallest location that
    ``resolve_homonyms`` matched to it.
    """
    points = geocodes.filter(f"in_state AND {HAS_COORDINATES}").select(
        "location", "lat", "lng"
    )
    city_points = points.join(name_matches.filter("n_id IS NOT NULL"), "location")
    city_coordinates = first_per_group(city_points, ["n_id"], ["location"]).selectExpr(
        "n_id AS site", "lat", "lng"
    )
    nearest = find_nearest_within_radius(
        points.select("lat", "lng").distinct(), city_coordinates, radius_km
    )
    matched = salted_join(points, nearest, ["lat", "lng"], spread_by=["location"])
    return matched.selectExpr(
        "location", "site AS n_id", "distance_km", "int(n_within) AS n_within"
    )


def match_best_places(
    geocodes: DataFrame, catalog: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Match each location to at most one place.

    The priority order is name match, radius match, the city with the most name matches in its state, then its country.
    """
    name_matches = checkpoint(
        resolve_homonyms(geocodes, catalog, crosswalk)
        .filter("n_id IS NOT NULL")
        .select("location", "n_id")
    )
    radius_matches = match_nearest_cities(geocodes, name_matches).selectExpr(
        "location", "n_id AS by_radius"
    )
    locations = geocodes.select("location", "country", "state")
    match_counts = (
        locations.join(name_matches, "location")
        .groupBy("country", "state", "n_id")
        .count()
    )
    top_cities = first_per_group(
        match_counts, ["country", "state"], [F.desc("count"), "n_id"]
    )
    top_cities = top_cities.selectExpr("country", "state", "n_id AS by_state")

    methods = ["name", "radius", "state", "country"]
    when_clauses = " ".join(
        f"WHEN by_{method} IS NOT NULL THEN '{method}'" for method in methods
    )
    return (
        salted_join(
            locations, top_cities, ["country", "state"], "left", spread_by=["location"]
        )
        .join(
            _build_country_id_lookup(catalog, crosswalk, "country", "by_country"),
            "country",
            "left",
        )
        .join(name_matches.withColumnRenamed("n_id", "by_name"), "location", "left")
        .join(radius_matches, "location", "left")
        .selectExpr(
            "location",
            f"coalesce({', '.join(f'by_{method}' for method in methods)}) AS n_id",
            f"CASE {when_clauses} ELSE 'none' END AS method",
        )
    )


def best_place_mapping(
    geocodes: DataFrame, catalog: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Build a mapping for event aggregation from ``match_best_places``, dropping unmatched locations."""
    geocodes = checkpoint(geocodes)
    return to_mapping(
        match_best_places(geocodes, catalog, crosswalk), geocodes, catalog, crosswalk
    )


def to_mapping(
    best_matches: DataFrame,
    geocodes: DataFrame,
    catalog: DataFrame,
    crosswalk: DataFrame,
) -> DataFrame:
    """Convert the locations that have an ``n_id`` to the mapping schema."""
    places = build_catalog_keys(catalog, crosswalk).groupBy("n_id")
    places = places.agg(
        *(F.min(column).alias(column) for column in ("kind", "n_name", "shortname"))
    )
    locations = best_matches.join(geocodes.select("location", "components"), "location")
    matched = salted_join(
        locations, places, ["n_id"], spread_by=["location"], costly=True
    )
    return matched.withColumnRenamed("location", "profile_location").select(
        MAPPING_COLUMNS
    )


def metro_areas(
    geocodes: DataFrame, users: DataFrame, link_km: float = METRO_LINK_KM
) -> DataFrame:
    """Group localities into metro areas by single-linkage clustering with a distance threshold of ``link_km``.

    Each area is named after its lexicographically smallest location.
    """
    points = geocodes.filter(f"locality IS NOT NULL AND {HAS_COORDINATES}").select(
        "location", "lat", "lng"
    )
    cluster_members = checkpoint(
        cluster_points(points, link_km).select("location", "cluster")
    )
    areas = (
        cluster_members.join(count_users_per_text(users), "location", "left")
        .groupBy("cluster")
        .agg(
            F.min("location").alias("area"),
            F.count("*").alias("n_locations"),
            F.expr("coalesce(sum(n_users), 0)").alias("n_users"),
        )
    )
    return salted_join(
        cluster_members, areas, ["cluster"], spread_by=["location"]
    ).drop("cluster")
