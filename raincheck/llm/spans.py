"""Utilities for merging half-open spans per document and removing them from text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raincheck.llm.arrays import (
    lengths_to_bounds,
    pack_binary,
    concat_ranges,
    lengths_to_row_indices,
)
from raincheck.llm.corpus import document_key, text_bytes

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``(key, start, end)`` spans into one sorted ``spans`` array per key."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window_spec))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def join_texts_with_spans(docs: DataFrame, merged_spans: DataFrame) -> DataFrame:
    """Return the ``doc_id``, binary ``text`` and ``spans`` of every document, with an empty array if it has no spans."""
    joined = docs.select(document_key(docs), text_bytes(docs)).join(
        merged_spans, "key", "left"
    )
    return joined.select(
        "key.doc_id",
        "text",
        F.coalesce("spans", F.array().cast(SPANS_SCHEMA)).alias("spans"),
    )


def flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each span in a column of span arrays."""
    flat = spans.flatten()
    return (
        lengths_to_row_indices(spans.value_lengths().to_numpy()),
        flat.field("start").to_numpy(),
        flat.field("end").to_numpy(),
    )


def remove_spans(
    data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with the spans removed. Spans must be sorted, disjoint and given as offsets into ``data``."""
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    return pack_binary(
        data[keep_mask],
        bounds - lengths_to_bounds(ends - starts)[np.searchsorted(starts, bounds)],
    )
