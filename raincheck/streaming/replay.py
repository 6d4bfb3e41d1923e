"""Replay historical data through a streaming job in batches, e.g. to test the job before deployment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from raincheck.sources.event_files import write_archive
from raincheck.sources.folders import Folder
from raincheck.sources.inputs import Inputs
from raincheck.sources.scratch import new_scratch_path
from raincheck.streaming.sinks import catch_up

BATCHES = 3


class Replay:
    """Stages batches of files for delivery to a ``landing`` directory. A batch may contain any number of files."""

    def __init__(self, spark: SparkSession, batches: int = BATCHES):
        replay_dir = new_scratch_path(spark, "replay")
        self.landing = Inputs(spark, f"{replay_dir}/landing")
        self._waiting = Inputs(spark, f"{replay_dir}/waiting")
        self._batches = batches
        self._routes: list[tuple[Folder, Folder]] = []

    def add_table(self, name: str, df: DataFrame, order_by: str) -> None:
        """Range-partition a table into Parquet batches of similar size, in ascending order of an integer column."""
        quantiles = [i / self._batches for i in range(self._batches)]
        boundaries = (
            df.agg(F.percentile_approx(order_by, quantiles, 100)).first()[0] or []
        )
        batch_id = sum(
            ((F.col(order_by) > boundary).cast("int") for boundary in boundaries[1:]),
            F.lit(0),
        )
        df.withColumn("batch", batch_id).write.partitionBy("batch").parquet(
            self._waiting.path(name)
        )
        self._route(self._waiting.path(name), self.landing.path(name))

    def add_event_files(self, lines: DataFrame) -> None:
        """Hash-partition event lines into batches by path, keeping each file intact."""
        staging_dir = f"{self._waiting.folder}/archive"
        write_archive(
            lines.withColumn("batch", F.pmod(F.hash("path"), self._batches)),
            staging_dir,
            ["batch"],
        )
        self._route(staging_dir, self.landing.folder)

    def play(self, job: DataStreamWriter) -> None:
        """Deliver one batch of every input at a time, resuming the job from its checkpoint after each delivery."""
        for batch_id in range(self._batches):
            self.deliver(batch_id)
            catch_up(job)

    def deliver(self, batch_id: int) -> None:
        """Move a batch to the landing directory unless it has already been delivered."""
        for staging, landing in self._routes:
            if staging.holds(f"batch={batch_id}"):
                staging.hand_over(f"batch={batch_id}", landing)

    def _route(self, staging: str, landing: str) -> None:
        target = Folder(self.landing.spark, landing)
        target.create()
        self._routes.append((Folder(self.landing.spark, staging), target))
