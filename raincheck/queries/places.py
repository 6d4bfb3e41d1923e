"""Queries for geocoding profile locations, matching them to catalog places and measuring coverage.

Location strings are compared exactly unless a query says otherwise. Ties between strings or ids are broken by taking
the smallest in byte order, so that results do not depend on row order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck.analysis import coverage
from raincheck.functions.text import is_blank
from raincheck.operators import gazetteer, geocodes, mappings, matching
from raincheck.operators.activity import count_users_per_text
from raincheck.operators.catalog import CITIES, COUNTRIES
from raincheck.plans import jobs
from raincheck.plans.dataset import Dataset
from raincheck.sources.scratch import checkpoint

_ADDRESS = ["shortname", "locality", "state", "country", "lat", "lng"]


def _get_addresses(data: Dataset) -> DataFrame:
    return checkpoint(
        data.geocodes().select("location", "in_state", "city_like", *_ADDRESS)
    )


def _store_mapping(
    spark: SparkSession, folder: str, warehouse: str | None, category: str, kind: str
) -> DataFrame:
    """Overwrite one kind of place in the active mapping, preserving the other kind if ``warehouse`` is given."""
    dataset = Dataset(spark, folder, warehouse)
    mapping = dataset.mapping(category)
    if warehouse:
        mapping = mapping.unionByName(
            dataset.mapping_in_use().filter(f"kind != '{kind}'")
        )
    return jobs.refresh_mapping(dataset.warehouse, mapping).filter(f"kind = '{kind}'")


def structured_locations(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Write geocoder responses as a typed table of locality, state, country and coordinates.

    Each location gets one row, parsed from the first result. Failed or empty responses have no results and null fields.
    """
    dataset = Dataset(spark, folder, warehouse)
    parsed = dataset.geocodes().select(
        "location", "n_results", "n_components", *_ADDRESS
    )
    return dataset.warehouse.publish("structured_locations", parsed)


def geocode_histogram(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Count profile locations per distinct geocoder response, most frequent first, to reveal failures and synonyms.

    Responses are compared as JSON values, ignoring key order, whitespace and escaping.
    """
    return geocodes.build_response_histogram(
        Dataset(spark, folder, warehouse).locations()
    )


def geocode_requests(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Write the profile locations that still need geocoding, with their user and event counts.

    A location is ``new`` if it was never requested, and ``failed`` if the response has no results list. Empty results
    are not retried, and blank locations are skipped.
    """
    dataset = Dataset(spark, folder, warehouse)
    pending_locations = geocodes.find_texts_to_geocode(
        dataset.events(), dataset.users(), dataset.own_geocodes()
    )
    return dataset.warehouse.publish("requests/geocodes", pending_locations)


def geocode_reuse(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Match new profile locations to geocoded ones after normalizing case, whitespace and Unicode form.

    Each match saves a geocoder call. ``donor`` is the matched location, whose response has at least one result.
    """
    dataset = Dataset(spark, folder, warehouse)
    return geocodes.find_normalized_matches(dataset.users(), dataset.locations())


def fuzzy_location_match(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Match new profile locations to geocoded ones within an edit distance of one, ignoring case.

    An edit inserts, deletes or substitutes one character. Strings under five characters are too ambiguous to match.
    """
    dataset = Dataset(spark, folder, warehouse)
    return geocodes.find_fuzzy_matches(dataset.users(), dataset.locations())


def geocode_profile_texts(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Infer geocodes for new profile locations from stored responses and append them to the locations table.

    Returns each new location with its place and match method; rows with method ``none`` are not appended. Jobs that
    count all spellings use the inferred response until the geocoder, which is still queried, returns a real one. An
    inferred location never becomes a place's canonical spelling.
    """
    dataset = Dataset(spark, folder, warehouse)
    known_locations = dataset.locations()
    texts = geocodes.find_unknown_texts(dataset.users(), known_locations).filter(
        ~is_blank("location")
    )
    # Build the gazetteer from real geocoder responses only, so that inference errors do not compound.
    responses = dataset.inputs.table_on_all_cores("locations")
    resolved = checkpoint(
        gazetteer.resolve_texts(
            texts, gazetteer.build_gazetteer(geocodes.parse_geocodes(responses))
        )
    )
    table = dataset.warehouse.locations
    appended = table.written_by(
        table.append(gazetteer.build_inferred_locations(resolved, responses))
    )
    return resolved.join(
        geocodes.parse_geocodes(appended).select("location", *_ADDRESS),
        "location",
        "left",
    )


def countries_in_profiles(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Write the mapping from country-only profile locations to catalog countries, one location per country.

    Geocoder and catalog codes are compared without translation; ``countries_by_crosswalk`` shows the resulting errors.
    """
    mapping = _store_mapping(spark, folder, warehouse, COUNTRIES, "country")
    return mapping.selectExpr(
        "shortname", "profile_location", "n_name AS n_shortname", "n_id"
    )


def cities_in_profiles(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Write the mapping from geocoded profile locations to catalog cities by name, one location per city.

    A location must have a state component and no minor division. Name is the only join key, so same-named cities in
    different countries get the same location; ``city_homonym_resolve`` disambiguates them.
    """
    mapping = _store_mapping(spark, folder, warehouse, CITIES, "city")
    return mapping.selectExpr(
        "n_id",
        "profile_location",
        "shortname",
        "n_name",
        "array_size(components) AS n_components",
    )


def mapping_refresh(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the stored mappings from the downloaded catalog and return the diff per place.

    Countries and cities are replaced in a single write, so a reader never sees one refreshed without the other.
    """
    dataset = Dataset(spark, folder, warehouse)
    geocoded = dataset.own_geocodes().select(
        "location", "shortname", "components", "country_like", "city_like"
    )
    geocoded = checkpoint(geocoded)
    dataset.warehouse.mapping.seed(mappings.place_mapping(geocoded, dataset.catalog()))
    old = (
        dataset.warehouse.mapping.read()
        .groupBy("kind", "n_id")
        .agg(F.min("profile_location").alias("profile_location"))
    )
    new = jobs.refresh_mapping(
        dataset.warehouse,
        mappings.place_mapping(geocoded, dataset.downloaded_catalog()),
    )
    return mappings.diff_mappings(old, new)


def match_coverage(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return the count and percentage of profile locations remaining at each stage from geocoding to mapping."""
    dataset = Dataset(spark, folder, warehouse)
    return coverage.compute_text_funnel(
        mappings.get_match_status(dataset.own_geocodes(), dataset.catalog())
    )


def unmatched_places_ranked(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return the top 100 geocoded places with no catalog match, ranked by event count.

    Spellings are grouped by name, state and country. These places are the best candidates for manual matching.
    """
    dataset = Dataset(spark, folder, warehouse)
    addresses = dataset.geocodes().select(
        "location", "country_like", "city_like", "shortname", "state", "country"
    )
    flagged = mappings.with_match_flags(addresses, dataset.catalog())
    return coverage.get_top_unmatched_places(dataset.events(), dataset.users(), flagged)


def countries_by_crosswalk(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Compare country matches through the ISO-to-FIPS crosswalk with matches on untranslated codes.

    ``verdict`` gives the crosswalk's effect on each match: ``same``, ``corrected``, ``gained``, ``lost``, or
    ``none`` if neither method finds a country.
    """
    dataset = Dataset(spark, folder, warehouse)
    return matching.compare_code_systems(
        dataset.geocodes(), dataset.catalog(COUNTRIES), dataset.crosswalk()
    )


def city_homonym_resolve(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Resolve each profile location to one catalog city, disambiguating same-named cities by country and state.

    ``basis`` indicates whether the city matches on ``state`` or only on ``country``. A location is left unmatched if
    all its candidates are in other countries.
    """
    dataset = Dataset(spark, folder, warehouse)
    return matching.resolve_homonyms(
        _get_addresses(dataset), dataset.catalog(CITIES), dataset.crosswalk()
    )


def nearest_city_match(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Match each geocoded location to the nearest catalog city within 50 km, so that small towns get weather data.

    The catalog has no coordinates, so a city qualifies only if ``city_homonym_resolve`` links it to a geocoded point.
    """
    dataset = Dataset(spark, folder, warehouse)
    addresses = _get_addresses(dataset)
    resolved = matching.resolve_homonyms(
        addresses, dataset.catalog(CITIES), dataset.crosswalk()
    )
    return matching.match_nearest_cities(addresses, resolved)


def best_place_match(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Write each profile location's best catalog match, trying name, radius, state and country in that order.

    Returns one row per geocoded location, with its match ``method`` and user count. The result becomes the
    warehouse's active mapping for aggregating events.
    """
    dataset = Dataset(spark, folder, warehouse)
    geocoded = checkpoint(dataset.geocodes())
    matches = checkpoint(
        matching.match_best_places(geocoded, dataset.catalog(), dataset.crosswalk())
    )
    jobs.refresh_mapping(
        dataset.warehouse,
        matching.to_mapping(matches, geocoded, dataset.catalog(), dataset.crosswalk()),
    )
    return matches.join(
        count_users_per_text(dataset.users()), "location", "left"
    ).fillna(0, ["n_users"])


def metro_areas(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Cluster geocoded localities connected by hops of at most 10 km, so that they can share a weather series.

    Returns each location's ``area``, named after its smallest location string, and the area's location and user counts.
    """
    dataset = Dataset(spark, folder, warehouse)
    return matching.metro_areas(dataset.geocodes(), dataset.users())
