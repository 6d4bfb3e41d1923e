"""Tables that the jobs persist between runs."""

from pyspark.sql import DataFrame, SparkSession

from raincheck import schemas
from raincheck.sources.tables import Table


class Warehouse:
    """A directory of persisted tables. ``tables`` maps names to job tables; batch job tables are also attributes.

    Published results are stored in the same directory under their own names.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.tables: dict[str, Table] = {}

        self.events = self._keep(
            "gh_events",
            schemas.STORED_EVENTS,
            key=("path",),
            partition_by="day",
            bulk=True,
        )
        self.loaded_files = self._keep("loaded_files", schemas.LOADED_FILES)
        self.users = self._keep("users", schemas.USERS, key=("id",))
        self.locations = self._keep("locations", schemas.LOCATIONS)
        self.catalog = self._keep(
            "catalog",
            schemas.CATALOG_FILES,
            partition_by="category",
            file_format="text",
        )
        self.mapping = self._keep("place_mapping", schemas.PLACE_MAPPING)
        self.weather = self._keep(
            "location_weather",
            schemas.LOCATION_WEATHER,
            key=("id",),
            partition_by="day",
        )
        self.report = self._keep("precipitation_report", schemas.PRECIPITATION_REPORT)

        self.held_files = self._keep("rejects/event_files", schemas.FILE_REJECTS)
        self.profile_rejects = self._keep("rejects/profiles", schemas.PROFILE_REJECTS)
        self.catalog_rejects = self._keep("rejects/catalog", schemas.PAGE_REJECTS)
        self.weather_rejects = self._keep("rejects/weather", schemas.PAGE_REJECTS)

        self._keep("rejects/event_lines", schemas.LINE_REJECTS)
        self._keep("live/unique_events", schemas.UNIQUE_EVENTS, partition_by="day")
        self._keep(
            "live/daily_activity", schemas.PLACE_COUNTS, key=("day", "location_id")
        )
        self._keep("live/closed_day_activity", schemas.PLACE_COUNTS)
        self._keep(
            "live/activity_with_rain",
            schemas.COUNTS_WITH_RAIN,
            key=("day", "location_id"),
        )
        self._keep("live/profile_requests", schemas.PROFILE_REQUESTS)
        self._keep("live/profile_results", schemas.PROFILE_RESULTS)
        self._keep("live/weather_pending", schemas.PLACE_COUNTS, partition_by="day")
        self._keep(
            "live/weather_offers",
            schemas.WEATHER_CANDIDATES,
            partition_by="activity_day",
        )
        self._keep("live/page_landings", schemas.PAGE_LANDINGS, partition_by="day")
        self._keep(
            "live/download_status", schemas.DOWNLOAD_STATUS, key=("location_id", "day")
        )

    def table(self, name: str, schema: str, **table_options) -> Table:
        """Return a handle to a table in this warehouse. ``table_options`` are passed through to ``Table``."""
        return Table(self.spark, f"{self.folder}/{name}", schema, **table_options)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named result table and return the rows as written."""
        table = self.table(name, df.schema.toNullable().toDDL())
        return table.written_by(table.replace(df))

    def _keep(self, name: str, schema: str, **table_options) -> Table:
        self.tables[name] = self.table(name, schema, **table_options)
        return self.tables[name]
