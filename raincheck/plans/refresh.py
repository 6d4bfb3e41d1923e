"""Run the batch jobs in order, from pending files and landed responses to the precipitation report."""

import logging
import time
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame

from raincheck.functions.dates import DayRange
from raincheck.operators import mappings, matching, report
from raincheck.plans import jobs
from raincheck.plans.dataset import Dataset
from raincheck.sources.folders import Folder

JOBS = (
    "import_events",
    "refresh_profiles",
    "refresh_catalog",
    "refresh_mapping",
    "enrich_weather",
    "write_report",
)

# Strategies for matching profile texts to places, ordered from fewest to most events located.
MATCHING_STRATEGIES = {
    "one-spelling": mappings.place_mapping,
    "all-spellings": mappings.all_spellings_mapping,
    "best-place": matching.best_place_mapping,
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Refresh:
    """A single run of the batch pipeline. Rerunning with the same ``run_id`` skips completed jobs.

    :param archive: directory of event files. If omitted, the input table of event lines is loaded.
    :param include_unknown: also look up authors who have no stored profile or status.
    :param matching: one of ``MATCHING_STRATEGIES``.
    :param translate_codes: match countries through the country code crosswalk, as ``best-place`` always does.
    :param all_pages: search all pages of a response for a reading, not just the first.
    :param reload: reload event files that have changed, replacing their previously loaded rows.
    """

    data: Dataset
    archive: str | None = None
    run_id: str = field(default_factory=lambda: uuid4().hex)
    profile_days: DayRange = jobs.PROFILE_DAYS
    weather_days: DayRange = jobs.WEATHER_DAYS
    include_unknown: bool = False
    matching: str = "one-spelling"
    translate_codes: bool = False
    all_pages: bool = False
    reload: bool = False

    def __post_init__(self) -> None:
        if self.matching not in MATCHING_STRATEGIES:
            raise ValueError(
                f"unknown matching {self.matching!r}; choose from {', '.join(MATCHING_STRATEGIES)}"
            )

    def run(self, *job_names: str) -> list[str]:
        """Run the named jobs (default: all) in pipeline order, skipping completed ones. Return the jobs executed."""
        if unknown_jobs := set(job_names) - set(JOBS):
            raise ValueError(
                f"unknown jobs {sorted(unknown_jobs)}; choose from {', '.join(JOBS)}"
            )
        marker_folder = Folder(
            self.data.spark, f"{self.data.warehouse.folder}/runs/{self.run_id}"
        )
        pending_jobs = [
            job
            for job in JOBS
            if job in (job_names or JOBS) and not marker_folder.holds(f"{job}.done")
        ]
        for job in pending_jobs:
            log.info("run %s: starting %s", self.run_id, job)
            start_time = time.monotonic()
            getattr(self, f"_{job}")()
            marker_folder.mark(f"{job}.done")
            log.info(
                "run %s: finished %s in %.1f s",
                self.run_id,
                job,
                time.monotonic() - start_time,
            )
        return pending_jobs

    def report(self) -> DataFrame:
        """Read the stored report and sort it in report order."""
        return report.sort_report(self.data.warehouse.report.read())

    def _import_events(self) -> None:
        archive = self.archive or self.data.unpack_archive()
        jobs.import_events(
            self.data.warehouse_with("gh_events"), archive, reload=self.reload
        )
        jobs.import_unique_events(self.data.warehouse)

    def _refresh_profiles(self) -> None:
        jobs.refresh_profiles(
            self.data.warehouse_with("users"),
            self.data.events(),
            self.data.profile_responses(),
            days=self.profile_days,
            tag=self.run_id,
            include_unknown=self.include_unknown,
        )

    def _refresh_catalog(self) -> None:
        jobs.refresh_catalog(
            self.data.warehouse, self.data.catalog_pages(), self.run_id
        )

    def _refresh_mapping(self) -> None:
        crosswalk = (
            self.data.crosswalk()
            if self.translate_codes or self.matching == "best-place"
            else None
        )
        geocodes = (
            self.data.own_geocodes()
            if self.matching == "one-spelling"
            else self.data.geocodes()
        )
        mapping = MATCHING_STRATEGIES[self.matching](
            geocodes, self.data.catalog(), crosswalk
        )
        jobs.refresh_mapping(self.data.warehouse, mapping, self.run_id)

    def _enrich_weather(self) -> None:
        jobs.enrich_weather(
            self.data.warehouse_with("location_weather"),
            self.data.activity(self.weather_days),
            self.data.weather_pages(),
            days=self.weather_days,
            tag=self.run_id,
            all_pages=self.all_pages,
        )

    def _write_report(self) -> None:
        self.data.warehouse.report.replace(
            report.build_ranked_report(self.data.weather()), self.run_id
        )
