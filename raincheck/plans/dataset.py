"""Access to the current tables and the derived tables shared across jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck.functions.dates import ALL_DAYS, DayRange
from raincheck.operators import (
    activity,
    catalog,
    events,
    geocodes,
    mappings,
    profiles,
    readings,
    weather,
)
from raincheck.plans.warehouse import Warehouse
from raincheck.primitives.rows import union_all
from raincheck.sources.event_files import is_pending_file, write_archive
from raincheck.sources.inputs import Inputs
from raincheck.sources.scratch import new_scratch_path

_RECORD_TABLES = {catalog.COUNTRIES: "country_records", catalog.CITIES: "city_records"}


class Dataset:
    """Lazy DataFrames over an input folder and a warehouse.

    Events, users, catalog, mapping and weather are read from the warehouse once a job has written them, and from
    the inputs until then. Raw API responses are always read from the inputs.
    """

    def __init__(self, spark: SparkSession, folder: str, warehouse: str | None = None):
        self.spark = spark
        self.inputs = Inputs(spark, folder)
        self._warehouse = Warehouse(spark, warehouse) if warehouse else None

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse that jobs write to. Created in the shared scratch space if none was provided."""
        if self._warehouse is None:
            self._warehouse = Warehouse(
                self.spark, new_scratch_path(self.spark, "warehouse")
            )
        return self._warehouse

    def warehouse_with(self, table_name: str) -> Warehouse:
        """Return the warehouse, first seeding the given table from the inputs if it does not exist."""
        table = self.warehouse.tables[table_name]
        if not table.exists():
            input_df = self.inputs.table(table_name)
            table.seed(
                events.with_day(input_df)
                if table is self.warehouse.events
                else input_df
            )
        return self.warehouse

    def events(self) -> DataFrame:
        """Return the events loaded so far."""
        return self._current("gh_events").drop("path")

    def unpack_archive(self) -> str:
        """Write the pending files in ``event_lines`` to an archive in scratch space and return its path."""
        archive_path = new_scratch_path(self.spark, "archive")
        write_archive(
            self.inputs.table("event_lines").filter(is_pending_file("path")),
            archive_path,
        )
        return archive_path

    def users(self) -> DataFrame:
        """Return the stored user profiles."""
        return self._current("users")

    def weather(self) -> DataFrame:
        """Return the stored weather with its activity counts."""
        return self._current("location_weather")

    def locations(self) -> DataFrame:
        """Return the raw geocoder responses, plus warehouse rows for location strings the geocoder has not seen."""
        responses = self.inputs.table_on_all_cores("locations")
        if not self._holds("locations"):
            return responses
        return responses.unionByName(
            self.warehouse.locations.read().join(responses, "location", "left_anti")
        )

    def geocodes(self) -> DataFrame:
        """Return all parsed geocodes, including those inferred from other location strings."""
        return geocodes.parse_geocodes(self.locations())

    def own_geocodes(self) -> DataFrame:
        """Parse only direct geocoder responses. Inferred ones must not set a place's spelling or satisfy a request."""
        return geocodes.parse_geocodes(self.inputs.table_on_all_cores("locations"))

    def crosswalk(self) -> DataFrame:
        """Return the mapping between geocoder and catalog country codes."""
        return self.inputs.table("country_codes")

    def input_records(self) -> DataFrame:
        """Return the ``(category, jsonrecord)`` rows of the input country and city catalogs."""
        return self._input_records(*_RECORD_TABLES)

    def catalog(self, category: str | None = None) -> DataFrame:
        """Parse the stored catalog, optionally filtered to one category."""
        categories = [category] if category else list(_RECORD_TABLES)
        if self._holds("catalog"):
            return catalog.from_records(
                self.warehouse.catalog.read().filter(F.col("category").isin(categories))
            )
        return catalog.from_records(self._input_records(*categories))

    def catalog_pages(self) -> DataFrame:
        """Return the raw pages of a newly downloaded catalog."""
        return self.inputs.table("catalog_pages")

    def downloaded_catalog(self) -> DataFrame:
        """Parse the newly downloaded catalog from its raw pages."""
        return catalog.from_pages(catalog.decode_catalog_pages(self.catalog_pages()))

    def mapping(self, category: str | None = None) -> DataFrame:
        """Recompute the mapping of each place in the stored catalog to one profile location string."""
        return mappings.place_mapping(self.own_geocodes(), self.catalog(category))

    def mapping_in_use(self) -> DataFrame:
        """Return the mapping used to count events, preferring the stored one regardless of how it was matched."""
        return (
            self.warehouse.mapping.read()
            if self._holds("place_mapping")
            else self.mapping()
        )

    def places(self) -> DataFrame:
        """Return the places that each mapped profile location string is attributed to."""
        return mappings.places_by_text(self.mapping_in_use())

    def activity(self, days: DayRange = ALL_DAYS) -> DataFrame:
        """Return event counts per day and place."""
        counts = activity.daily_activity(
            self.events(), self.users(), self.places(), days
        )
        return (
            activity.merge_spellings(counts) if self._holds("place_mapping") else counts
        )

    def profile_responses(self) -> DataFrame:
        """Return the raw profile lookup responses."""
        return self.inputs.table_on_all_cores("profile_responses")

    def profile_results(self) -> DataFrame:
        """Return the decoded result of each profile lookup."""
        return profiles.decode_responses(self.profile_responses())

    def weather_pages(self) -> DataFrame:
        """Return the raw weather pages."""
        return self.inputs.table_on_all_cores("measurement_pages")

    def pending_activity(self, days: DayRange = ALL_DAYS) -> DataFrame:
        """Return event counts for each day and place with no stored weather."""
        return weather.pending_activity(self.activity(days), self.weather(), days)

    def answers(self, days: DayRange = ALL_DAYS) -> DataFrame:
        """Return the first rain and temperature results on the first page for each place and day."""
        return weather.get_first_responses(
            weather.decode_weather_responses(self.weather_pages(), days)
        )

    def readings(self) -> DataFrame:
        """Return all station readings in the raw weather pages."""
        return readings.flatten_readings(
            readings.decode_weather_pages(self.weather_pages())
        )

    def _holds(self, table_name: str) -> bool:
        return (
            self._warehouse is not None and self._warehouse.tables[table_name].exists()
        )

    def _current(self, table_name: str) -> DataFrame:
        return (
            self.warehouse.tables[table_name].read()
            if self._holds(table_name)
            else self.inputs.table(table_name)
        )

    def _input_records(self, *categories: str) -> DataFrame:
        return union_all(
            self.inputs.table(_RECORD_TABLES[category]).select(
                F.lit(category).alias("category"), "jsonrecord"
            )
            for category in categories
        )
