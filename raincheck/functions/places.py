"""Expressions for parsing catalog IDs, catalog names and geocoder address components."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address component types used by the geocoder.
COUNTRY = "country"
STATE = "administrative_area_level_1"
MINOR_DIVISION = "administrative_area_level_5"
LOCALITY = "locality"


def country_code(place_id: Column | str) -> Column:
    """The country code in a catalog id: ``K7`` for both ``FIPS:K7`` and ``CITY:K70000123``."""
    return F.substring(place_id, 6, 2)


def strip_city_suffix(name: str) -> Column:
    """Strip the ``", ST K7"`` suffix from a catalog city name. Names without a suffix return an empty string."""
    return F.expr(f"left({name}, instr({name}, ', ') - 1)")


def has_component_type(components: str, component_type: str) -> Column:
    """Check whether any component has the given type. Missing components or types return false, never null."""
    return F.expr(
        f"exists({components}, part -> array_contains(part.types, '{component_type}')) IS TRUE"
    )


def get_component_name(components: str, component_type: str) -> Column:
    """Return the short name of the first component with the given type."""
    return F.expr(
        f"get(filter({components}, part -> array_contains(part.types, '{component_type}')), 0).short_name"
    )
