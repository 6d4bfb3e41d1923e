"""Parse geocoder responses and find profile locations that still need geocoding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.documents import canonicalize_json, parse_strict_json
from raincheck.functions.places import (
    COUNTRY,
    LOCALITY,
    MINOR_DIVISION,
    STATE,
    get_component_name,
    has_component_type,
)
from raincheck.functions.text import is_blank, normal_form
from raincheck.operators.activity import count_events_per_text, count_users_per_text
from raincheck.primitives.edits import match_within_one_edit
from raincheck.primitives.ordering import with_rank
from raincheck.primitives.rows import with_computed
from raincheck.primitives.skew import salted_join
from raincheck.sources.scratch import checkpoint

HAS_COORDINATES = "lat IS NOT NULL AND lng IS NOT NULL"
MIN_FUZZY_MATCH_LENGTH = 5


def parse_geocodes(locations: DataFrame) -> DataFrame:
    """Parse the first result of each geocoder response into one typed row per profile location.

    ``answered`` is true if the response is a result list, even an empty one. A location is ``country_like`` if its
    only address component is a country, and ``city_like`` if it has a state component but no minor division.
    """
    parsed = with_computed(
        locations, "results", parse_strict_json("data", schemas.GEOCODER_RESPONSE)
    )
    first_results = parsed.selectExpr(
        "location",
        "results IS NOT NULL AS answered",
        "coalesce(array_size(results), 0) AS n_results",
        "get(results, 0).address_components AS components",
        "get(results, 0).geometry.location.lat AS lat",
        "get(results, 0).geometry.location.lng AS lng",
    )
    n_components = F.array_size("components")
    in_state = has_component_type("components", STATE)
    return first_results.withColumns(
        {
            "n_components": n_components,
            "shortname": F.expr("get(components, 0).short_name"),
            "locality": get_component_name("components", LOCALITY),
            "state": get_component_name("components", STATE),
            "country": get_component_name("components", COUNTRY),
            "in_state": in_state,
            "country_like": has_component_type("components", COUNTRY)
            & (n_components == 1),
            "city_like": in_state & ~has_component_type("components", MINOR_DIVISION),
        }
    )


def countries_by_text(geocodes: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``location``, ``country`` and ``extra_cols`` for locations with a geocoded country."""
    return geocodes.filter("country IS NOT NULL").select(
        "location", "country", *extra_cols
    )


def build_response_histogram(locations: DataFrame) -> DataFrame:
    """Count locations per distinct response and rank by frequency. Frequent responses reveal failures and synonyms."""
    canonical = with_computed(locations, "canonical", canonicalize_json("data"))
    response_counts = checkpoint(
        canonical.groupBy(
            F.isnull("canonical"), F.sha2(F.coalesce("canonical", "data"), 256)
        )
        .agg(
            F.min("location").alias("first_location"),
            F.min_by("data", "location").alias("data"),
            F.count("*").alias("c"),
        )
        .select("first_location", "data", "c")
    )
    ranks = with_rank(
        response_counts.groupBy("c").count(),
        [F.desc("c")],
        "frequency_rank",
        weight="count",
    )
    ranked = salted_join(response_counts, ranks, ["c"], spread_by=["first_location"])
    return ranked.select("first_location", "data", "c", "frequency_rank").orderBy(
        "frequency_rank", "first_location"
    )


def find_texts_to_geocode(
    events: DataFrame, users: DataFrame, geocodes: DataFrame
) -> DataFrame:
    """Return locations that were never geocoded or received no result list, with their user and event counts."""
    user_counts = count_users_per_text(users).filter(~is_blank("location"))
    pending = user_counts.join(
        geocodes.select("location", "answered"), "location", "left"
    ).filter("answered IS NOT TRUE")
    return pending.join(
        count_events_per_text(events, users).drop("n_users"), "location", "left"
    ).selectExpr(
        "location",
        "if(answered IS NULL, 'new', 'failed') AS reason",
        "n_users",
        "coalesce(n_events, 0) AS n_events",
    )


def find_unknown_texts(users: DataFrame, locations: DataFrame) -> DataFrame:
    """Return profile locations missing from the locations table, with their ``n_users``."""
    return count_users_per_text(users).join(
        locations.select("location"), "location", "left_anti"
    )


def _get_donor_texts(locations: DataFrame) -> DataFrame:
    return parse_geocodes(locations).filter("n_results > 0").select("location")


def find_normalized_matches(users: DataFrame, locations: DataFrame) -> DataFrame:
    """Match unknown locations to a geocoded ``donor`` after normalizing case, whitespace and Unicode form."""
    donors = (
        with_computed(
            _get_donor_texts(locations), "normal_form", normal_form("location")
        )
        .groupBy("normal_form")
        .agg(F.min("location").alias("donor"), F.count("*").alias("n_donors"))
    )
    unknown_locations = with_computed(
        find_unknown_texts(users, locations), "normal_form", normal_form("location")
    )
    unknown_locations = unknown_locations.filter("normal_form != ''")
    matched = salted_join(
        unknown_locations, donors, ["normal_form"], spread_by=["location"], costly=True
    )
    return matched.select("location", "normal_form", "donor", "n_donors", "n_users")


def find_fuzzy_matches(users: DataFrame, locations: DataFrame) -> DataFrame:
    """Match unknown locations to a geocoded ``donor`` within one edit, ignoring case.

    Very short strings are skipped because they are too ambiguous.
    """
    unknown_locations = find_unknown_texts(users, locations).filter(
        F.length("location") >= MIN_FUZZY_MATCH_LENGTH
    )
    unknown_locations = checkpoint(
        unknown_locations.selectExpr("location", "lower(location) AS text")
    )
    matches = match_within_one_edit(
        unknown_locations,
        _get_donor_texts(locations).selectExpr(
            "lower(location) AS text", "location AS label"
        ),
    )
    matched = salted_join(unknown_locations, matches, ["text"], spread_by=["location"])
    return matched.selectExpr(
        "location", "label AS donor", "distance", "n_matches AS n_donors"
    )
