"""Shared scratch storage for intermediate results, accessible to all executors and resilient to executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from raincheck.sources.folders import Folder, literal_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_work_folder: ContextVar[str | None] = ContextVar("work_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="raincheck-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    parent_dir = _work_folder.get() or f"{get_checkpoint_dir(spark)}/raincheck"
    return f"{parent_dir}/{prefix}-{uuid4().hex}"


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch data created in the block on exit. DataFrames staged there become unreadable."""
    with Folder(
        spark, f"{get_checkpoint_dir(spark)}/raincheck"
    ).temporary_subfolder() as scratch_dir:
        token = _work_folder.set(scratch_dir)
        try:
            yield
        finally:
            _work_folder.reset(token)


def keeps_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to stage its result and delete its intermediate scratch data."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_scratch_path(df.sparkSession, "result")
        with releasing_scratch(df.sparkSession):
            return _write_and_reload(step(df, *args, **kwargs), path, {})

    return wrapper


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame to shared storage. Use this for results that are read several times."""
    if _work_folder.get():
        return stage_as_parquet(df)
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(
    df: DataFrame, options: Mapping[str, str | int] | None = None
) -> DataFrame:
    """Materialize a DataFrame as Parquet in scratch storage.

    This has more startup overhead than ``checkpoint``, but is compact and provides column pruning and size statistics.
    Use it for results as large as the events or readings, and in loops, where each join multiplies size estimates.
    """
    return _write_and_reload(
        df, new_scratch_path(df.sparkSession, "stage"), options or {}
    )


def _write_and_reload(
    df: DataFrame, path: str, options: Mapping[str, str | int]
) -> DataFrame:
    """Write a DataFrame and read it back, cleaning up its shuffle files without waiting for garbage collection."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(literal_path(path))
