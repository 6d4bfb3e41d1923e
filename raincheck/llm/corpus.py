"""Shared Spark helpers for reading tables, building document keys and staging large rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck.llm.arrays import Batches
from raincheck.sources.folders import literal_path
from raincheck.sources.inputs import ensure_parallelism
from raincheck.sources.scratch import stage_as_parquet

# Parquet options that keep reader and writer buffers small for rows of up to several megabytes.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": "false",
    "parquet.statistics.truncate.length": 64,
}

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_ARROW_BATCH_BYTES = 8_000_000


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(literal_path(f"{data_dir}/{table_name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it has too few files to use all cores."""
    return ensure_parallelism(
        read_table(spark, data_dir, "documents"), f"{data_dir}/documents.parquet"
    )


def document_id(docs: DataFrame) -> Column:
    """Return ``doc_id`` cast to bigint."""
    return docs["doc_id"].cast("bigint").alias("doc_id")


def document_key(docs: DataFrame) -> Column:
    """Build a composite ``key`` for joining results back to documents, even when IDs are null or not unique."""
    return F.struct(
        document_id(docs), F.xxhash64(docs["text"]).alias("text_hash")
    ).alias("key")


def text_bytes(docs: DataFrame) -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(docs["text"], F.lit("")).cast("binary").alias("text")


def estimate_num_partitions(docs: DataFrame, partition_bytes: int) -> int:
    """Estimate the partition count needed to use all cores with at most ``partition_bytes`` of text per partition."""
    n_bytes = docs.agg(F.sum(F.octet_length(docs["text"]))).first()[0] or 0
    return max(
        n_bytes // partition_bytes + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with batches limited to a few megabytes by default."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size limit unless the session already configures one. This does not affect results.

    Several off-heap copies of each batch exist during transfer to Python, and Spark's default is tuned for small rows.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _DEFAULT_ARROW_BATCH_BYTES)


def stage_large_rows(df: DataFrame) -> DataFrame:
    """Stage a DataFrame as Parquet with options tuned for rows containing documents or packed arrays."""
    return stage_as_parquet(
        df,
        {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": 1,
            **LARGE_ROW_PARQUET_OPTIONS,
        },
    )
