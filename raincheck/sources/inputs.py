"""Batch and streaming readers for the input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from raincheck import schemas
from raincheck.sources.folders import Folder, literal_path

# File streams list folders recursively, process a backlog in bounded micro-batches, and never skip files due to age.
FILE_STREAM_OPTIONS = {
    "recursiveFileLookup": True,
    "maxBytesPerTrigger": 256 * 2**30,
    "maxFileAge": "36500d",
}

# Typical size of a Parquet row group, which is the smallest split that a task can read.
_ROW_GROUP_BYTES = 128 * 2**20


def ensure_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` across all cores if scanning its Parquet files at ``path`` would leave some idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_files, n_bytes = Folder(df.sparkSession, path).measure()
    return (
        df.repartition(parallelism)
        if max(n_files, n_bytes / _ROW_GROUP_BYTES) < parallelism
        else df
    )


@dataclass(frozen=True)
class Inputs:
    """A read-only folder with one Parquet file or dataset ``<name>.parquet`` per input table."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read one of ``schemas.INPUT_TABLES`` with its declared schema."""
        return self.spark.read.schema(schemas.INPUT_TABLES[name]).parquet(
            literal_path(self.path(name))
        )

    def table_on_all_cores(self, name: str) -> DataFrame:
        """Read a table whose rows are expensive to parse, repartitioning it if the scan would leave cores idle."""
        return ensure_parallelism(self.table(name), self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Stream a table's rows as files arrive in its folder or subfolders, oldest files first."""
        reader = self.spark.readStream.schema(schemas.INPUT_TABLES[name]).options(
            **FILE_STREAM_OPTIONS
        )
        return reader.parquet(literal_path(self.path(name)))
