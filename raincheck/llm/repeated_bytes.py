"""Exact substring deduplication: use suffix arrays to remove long byte strings that occur more than once in a corpus.

A suffix array of the whole corpus would not fit in one task, so the text is partitioned by minimizer. The **anchor**
of a sliding window is its minimizer, the smallest hash among its substrings of a fixed shorter length, so identical
windows have the same anchor. Consecutive windows with the same anchor form a **segment**, and the distinct segments
with the same anchor form a **family**. Duplicate windows always fall in the same family, so each family gets its own
suffix array, in which identical windows are adjacent.

Segments are counted and deduplicated before sorting. The sort is skipped for families that cannot contain a repeat,
or whose segments are all duplicated. A family too large for one task, such as at the boundary of a passage shared by
many documents, is split recursively using longer anchors, up to the full window length.

Most segments contain their anchor exactly once, at an offset called the **pivot**. No window starts after the pivot,
so the tail of such a segment is encoded as a single symbol when building the suffix array.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from raincheck.llm.arrays import (
    Batches,
    lengths_to_bounds,
    partition_by_hash,
    find_equal_runs,
    mix64,
    pack_binary,
    concat_ranges,
    chunk_text_batches,
    find_true_runs,
    unpack_binary,
)
from raincheck.llm.corpus import (
    estimate_num_partitions,
    document_key,
    map_batches,
    stage_large_rows,
    text_bytes,
)
from raincheck.llm.spans import (
    SPANS_SCHEMA,
    remove_spans,
    flatten_spans,
    merge_spans,
    join_texts_with_spans,
)
from raincheck.llm.suffix_array import suffix_array
from raincheck.primitives.skew import salted_join
from raincheck.sources.scratch import keeps_only_result, stage_as_parquet

_SEGMENT = ["anchor", "digest"]
_HASHED_BYTES = 2**18
_COUNTED_BYTES = 2**25
_SORTED_BYTES = 2**21
_CUT_BYTES = 2**21
_COMPARED_WINDOWS = 2**11
_CROWDED = -1
_NO_PIVOT = -1
_PLACE = ["copies", "start", "end", "anchor", "digest", "pivot"]


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, max_family: int = 16
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross a
    document boundary.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets, and the
    ``kept`` bytes, which are binary because a span may end inside a multi-byte character. Null text is treated as
    empty. Ids do not affect matching, so they may be null or duplicated; duplicate rows count as separate occurrences.
    Empty input returns no rows.

    :param max_family: maximum number of distinct segments per suffix array. Does not affect the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    docs_with_spans = join_texts_with_spans(
        docs, _find_spans(docs, min_bytes, max_family)
    )
    return map_batches(
        docs_with_spans,
        _remove_byte_spans,
        f"doc_id bigint, n_bytes bigint, spans {SPANS_SCHEMA}, kept binary",
    )


@keeps_only_result
def _find_spans(docs: DataFrame, window: int, max_family: int) -> DataFrame:
    texts = docs.select(
        document_key(docs), text_bytes(docs), F.lit(1).cast("bigint").alias("copies")
    )
    anchor_lengths = sorted({max(8, window // 3), max(8, window * 9 // 10), window})
    return merge_spans(
        _find_unmerged_repeats(texts, window, anchor_lengths, max_family)
    )


def _find_unmerged_repeats(
    texts: DataFrame, window: int, anchor_lengths: list[int], max_family: int
) -> DataFrame:
    """Find the repeated ``(key, start, end)`` spans in ``(key, text, copies)`` rows, without merging overlaps."""
    anchor_length, *longer_anchors = anchor_lengths
    occurrences = _find_shared_segments(texts, window, anchor_length)
    segments = stage_as_parquet(
        occurrences.groupBy(*_SEGMENT).agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct("key", "start", "end", "pivot")).alias("place"),
        )
    ).select(*_SEGMENT, "copies", "place.*")
    families = segments.groupBy("anchor").agg(
        F.count("*").alias("size"), F.min("copies").alias("fewest")
    )
    needs_split = (F.col("size") > max_family) & F.lit(bool(longer_anchors))
    size_class = F.when(needs_split, _CROWDED).otherwise(F.ceil(F.log2("size")))
    unresolved_families = families.filter("fewest = 1").select(
        "anchor", size_class.alias("size_class")
    )
    candidates = _with_segment_text(
        salted_join(segments, unresolved_families, ["anchor"], spread_by=["digest"]),
        texts,
    )
    n_bytes = dict(candidates.groupBy("size_class").agg(F.sum("length")).collect())
    is_oversized = F.col("size_class") == _CROWDED
    has_oversized = n_bytes.pop(_CROWDED, 0) > 0

    repeated_spans = segments.filter("copies > 1").selectExpr(
        *_SEGMENT, "0L AS start", "end - start AS end"
    )
    if n_bytes:
        repeated_spans = repeated_spans.union(
            _find_repeats_by_family(candidates.filter(~is_oversized), window, n_bytes)
        )
    if has_oversized:
        texts_to_split = candidates.filter(is_oversized).select(
            F.struct(*_SEGMENT).alias("key"), "text", "copies"
        )
        # There may be one span per window, so merge them before the join fans them out to every occurrence.
        nested_spans = merge_spans(
            _find_unmerged_repeats(texts_to_split, window, longer_anchors, max_family)
        )
        repeated_spans = repeated_spans.union(
            nested_spans.select("key.*", F.inline("spans"))
        )
    segment_offsets = occurrences.selectExpr(*_SEGMENT, "key", "start AS origin")
    spans_with_offsets = salted_join(
        segment_offsets, repeated_spans, _SEGMENT, spread_by=["key", "origin"]
    )
    return spans_with_offsets.selectExpr(
        "key", "origin + start AS start", "origin + end AS end"
    )


@keeps_only_result
def _find_shared_segments(
    texts: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Locate the segments whose anchor occurs more than once, without shuffling any text."""
    schema = ", ".join(
        [texts.select("key").schema.toDDL(), *(f"{name} bigint" for name in _PLACE)]
    )
    # Fewer candidate anchors per window produce more segments for the same input size.
    n_buckets = estimate_num_partitions(
        texts, _COUNTED_BYTES * max(window - anchor_length, window // 4) // window
    )
    partition_segments = partial(
        _partition_segments,
        window=window,
        anchor_length=anchor_length,
        n_buckets=n_buckets,
    )
    buckets = map_batches(
        texts, partition_segments, "bucket int, places binary"
    ).repartition(n_buckets, "bucket")
    return buckets.groupBy("bucket").applyInArrow(
        lambda bucket: _filter_shared_segments(bucket), schema
    )


def _partition_segments(
    batches: Batches, window: int, anchor_length: int, n_buckets: int
) -> Batches:
    """Hash-partition each batch's segments by anchor and serialize them per bucket.

    Anchors that repeat within a batch are flagged as ``shared``. Only the first segment goes to the anchor's bucket,
    so that other batches can match it. The rest are salted to keep frequent anchors from causing skew.
    """
    for batch in batches:
        if not (
            segment_batches := list(
                _segment_texts(iter([batch]), window, anchor_length)
            )
        ):
            continue
        occurrences = pa.concat_batches(segment_batches)
        anchors = occurrences["anchor"].to_numpy().view(np.uint64)
        _, first_indices, codes, counts = np.unique_all(anchors)
        is_shared = (
            (counts[codes] > 1)
            | (occurrences["copies"].to_numpy() > 1)
            | (occurrences["pivot"].to_numpy() == _NO_PIVOT)
        )
        salts = (np.arange(len(codes)) - first_indices[codes]).astype(np.uint64)
        order, buckets, bounds = partition_by_hash(mix64(anchors + salts), n_buckets)
        occurrences = occurrences.append_column("shared", pa.array(is_shared)).take(
            order
        )
        yield pa.record_batch(
            {
                "bucket": buckets,
                "places": [
                    _serialize_batch(occurrences[a:b]) for a, b in pairwise(bounds)
                ],
            }
        )


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _filter_shared_segments(bucket: pa.Table) -> pa.Table:
    occurrences = pa.Table.from_batches(
        [pa.ipc.open_stream(x.as_buffer()).read_next_batch() for x in bucket["places"]]
    )
    occurrences = occurrences.combine_chunks()
    codes = occurrences["anchor"].chunk(0).dictionary_encode().indices.to_numpy()
    return occurrences.drop_columns("shared").filter(
        (np.bincount(codes)[codes] > 1) | occurrences["shared"].to_numpy()
    )


def _segment_texts(batches: Batches, window: int, anchor_length: int) -> Batches:
    """Split texts into segments. A segment in which the anchor recurs may have internal repeats and gets no pivot."""
    n_substrings = window - anchor_length + 1
    for chunk in chunk_text_batches(batches, _HASHED_BYTES):
        data, bounds = unpack_binary(chunk["text"])
        if len(data) < window:
            continue
        positions, hashes = _find_candidate_anchors(data, anchor_length, n_substrings)
        change_points, anchors = _find_anchor_changes(
            positions, hashes, n_substrings, len(data) - window + 1
        )
        row_indices, starts, n_windows = _find_anchor_runs(
            change_points, bounds, window, longest=2 * n_substrings
        )
        anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]
        ends = starts + n_windows + window - 1

        first_candidates = np.searchsorted(positions, starts)
        counts = (
            np.searchsorted(positions, ends - anchor_length, "right") - first_candidates
        )
        candidate_indices = concat_ranges(first_candidates, counts)
        matches = np.flatnonzero(hashes[candidate_indices] == anchors.repeat(counts))
        match_bounds = np.searchsorted(matches, lengths_to_bounds(counts))
        pivots = positions[candidate_indices[matches[match_bounds[:-1]]]] - starts
        yield pa.record_batch(
            {
                "key": chunk["key"].take(row_indices),
                "copies": chunk["copies"].take(row_indices),
                "start": starts - bounds[row_indices],
                "end": ends - bounds[row_indices],
                "anchor": anchors.view(np.int64),
                "digest": _hash_segments(data, starts, ends).view(np.int64),
                "pivot": np.where(np.diff(match_bounds) == 1, pivots, _NO_PIVOT),
            }
        )


def _hash_segments(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    buffer = data.tobytes()
    return np.array(
        [
            xxh3_64_intdigest(buffer[a:b])
            for a, b in zip(starts.tolist(), ends.tolist())
        ],
        np.uint64,
    )


def _find_candidate_anchors(
    data: np.ndarray, anchor_length: int, n_substrings: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the substrings that may be the minimizer of some window.

    The top 16 bits of a hash depend only on the first eight bytes. They serve as a cheap prefilter that eliminates
    nearly all other substrings.
    """
    prefix_hashes = data[: len(data) - anchor_length + 8].astype(np.uint16)
    for step, multiplier in ((1, 0x9E37), (2, 0x79B9), (4, 0x7C15)):
        prefix_hashes *= multiplier
        prefix_hashes = prefix_hashes[:-step] + (
            prefix_hashes[step:] ^ prefix_hashes[step:] >> 7
        )
    prefix_hashes *= 0xE5B9
    window_mins = np.pad(
        _sliding_window_min(prefix_hashes, n_substrings), n_substrings - 1
    )
    max_window_mins = ~_sliding_window_min(~window_mins, n_substrings)
    positions = np.flatnonzero(prefix_hashes == max_window_mins)
    substring_hashes = _hash_segments(data, positions, positions + anchor_length)
    return (
        positions,
        prefix_hashes[positions].astype(np.uint64) << 48 | substring_hashes >> 16,
    )


def _find_anchor_changes(
    positions: np.ndarray, hashes: np.ndarray, n_substrings: int, n: int
) -> tuple[np.ndarray, ...]:
    """Return the indices at which the anchor changes across ``n`` windows, and the new anchor at each."""
    windows = np.sort(
        np.concatenate([[0], positions - n_substrings + 1, positions + 1]),
        kind="stable",
    )
    windows = windows[(windows >= 0) & (windows < n)]
    candidate_bounds = np.searchsorted(
        positions, [windows, windows + n_substrings]
    ).T.ravel()
    anchors = np.minimum.reduceat(np.pad(hashes, (0, 1)), candidate_bounds)[::2]
    run_starts = find_equal_runs(anchors)[0]
    return windows[run_starts], anchors[run_starts]


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _find_anchor_runs(
    change_points: np.ndarray, bounds: np.ndarray, window: int, longest: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, first window and window count of each run of windows with the same anchor.

    Runs of more than ``longest`` windows, which occur in periodic text, are split.
    """
    limits = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    split_points = np.sort(np.concatenate([change_points, bounds, limits]))
    row_indices = np.searchsorted(bounds[:-1], split_points[:-1], "right") - 1
    lengths = np.where(
        split_points[:-1] < limits[row_indices], np.diff(split_points), 0
    )
    n_runs = -(-lengths // longest)
    starts = split_points[:-1].repeat(n_runs) + longest * concat_ranges(0, n_runs)
    return (
        row_indices.repeat(n_runs),
        starts,
        np.minimum(split_points[1:].repeat(n_runs) - starts, longest),
    )


def _with_segment_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each segment's ``text``, extracted from one of its occurrences."""
    fields = F.struct(*_SEGMENT, "copies", "size_class", "pivot", "start", "end")
    spans_by_key = segments.groupBy(_string_join_key()).agg(
        F.collect_list(fields).alias("spans")
    )
    texts_with_spans = (
        texts.select(_string_join_key(), "text")
        .dropDuplicates(["key"])
        .join(spans_by_key, "key")
        .select("text", "spans")
    )
    schema = "anchor bigint, digest bigint, copies bigint, size_class bigint, pivot bigint, length bigint, text binary"
    return stage_large_rows(map_batches(texts_with_spans, _extract_segments, schema))


def _string_join_key() -> Column:
    """Cast the join key to a string. Joining on structs when one side was staged needs a cast that adds a shuffle."""
    return F.col("key").cast("string").alias("key")


def _extract_segments(batches: Batches) -> Batches:
    for chunk in chunk_text_batches(batches, _HASHED_BYTES):
        data, bounds = unpack_binary(chunk["text"])
        row_indices, starts, ends = flatten_spans(chunk["spans"])
        buffer, offsets, lengths = (
            data.tobytes(),
            bounds[row_indices] + starts,
            ends - starts,
        )
        segment_texts = [
            buffer[offset : offset + length]
            for offset, length in zip(offsets.tolist(), lengths.tolist())
        ]
        yield (
            pa.RecordBatch.from_struct_array(chunk["spans"].flatten())
            .drop_columns(["start", "end"])
            .append_column("length", pa.array(lengths))
            .append_column("text", pa.array(segment_texts, pa.binary()))
        )


def _find_repeats_by_family(
    segments: DataFrame, window: int, n_bytes: dict[int, int]
) -> DataFrame:
    """Find the repeated spans within each segment. ``n_bytes`` maps each size class to its total size in bytes.

    Families are sorted in shards of about 2 MB. The number of sort steps depends on a shard's largest family, so each
    shard contains families of a single size class.
    """
    n_shards = F.create_map(
        *(
            F.lit(n)
            for size_class, size in n_bytes.items()
            for n in (size_class, size // _SORTED_BYTES + 1)
        )
    )
    shards = segments.withColumn(
        "shard", F.pmod(F.xxhash64("anchor"), n_shards[F.col("size_class").cast("int")])
    )
    # Sorting is expensive relative to its input size, so set an explicit partition count to prevent AQE coalescing.
    n_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "anchor bigint, digest bigint, start bigint, end bigint"
    grouped = shards.repartition(n_partitions, "size_class", "shard").groupBy(
        "size_class", "shard"
    )
    return grouped.applyInArrow(
        lambda shard: _find_repeats_in_shard(shard, window), schema
    )


def _build_sort_symbols(
    data: np.ndarray, bounds: np.ndarray, family_ids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build the input symbols for the suffix array, and their bounds.

    Each segment is encoded as the bytes before its pivot, followed by the rank of its tail within its family.
    Identical windows have the same pivot offset and ranks preserve byte order, so these windows remain adjacent after
    sorting. If any segment in a family has no pivot, the whole family keeps all its bytes.
    """
    lengths = np.diff(bounds)
    head_lengths = np.where(
        np.isin(family_ids, family_ids[pivots == _NO_PIVOT]), lengths, pivots
    )
    heads_and_tails = pack_binary(
        data,
        np.append(
            np.column_stack([bounds[:-1], bounds[:-1] + head_lengths]), len(data)
        ),
    )
    tails = pa.table(
        {
            "family": family_ids,
            "rest": heads_and_tails.take(np.arange(1, len(heads_and_tails), 2)),
        }
    )
    order = pc.sort_indices(
        tails, [("family", "ascending"), ("rest", "ascending")]
    ).to_numpy()
    symbols = data.take(
        concat_ranges(bounds[:-1], head_lengths + 1), mode="clip"
    ).astype(np.int32)
    symbol_bounds = lengths_to_bounds(head_lengths + 1)
    symbols[symbol_bounds[1:][order] - 1] = 256 + concat_ranges(
        0, np.bincount(family_ids)
    )
    return symbols, symbol_bounds


def _find_repeats_in_shard(shard: pa.Table, window: int) -> pa.Table:
    data, bounds = unpack_binary(shard["text"])
    n_windows = np.diff(bounds) - window + 1
    family_ids = np.unique_inverse(shard["anchor"].to_numpy()).inverse_indices
    symbols, symbol_bounds = _build_sort_symbols(
        data, bounds, family_ids, shard["pivot"].to_numpy()
    )
    window_bounds = lengths_to_bounds(n_windows)
    positions = concat_ranges(bounds[:-1], n_windows)
    symbol_to_window = np.full(len(symbols), -1)
    symbol_to_window[concat_ranges(symbol_bounds[:-1], n_windows)] = np.arange(
        len(positions)
    )
    order = symbol_to_window[suffix_array(symbols, symbol_bounds, family_ids)]
    order = order[order >= 0]

    is_repeated = (shard["copies"].to_numpy() > 1).repeat(n_windows)
    windows = np.lib.stride_tricks.sliding_window_view(data, window)
    for offset in range(0, len(order), _COMPARED_WINDOWS):
        window_indices = order[offset : offset + _COMPARED_WINDOWS + 1]
        contents = pack_binary(
            windows[positions[window_indices]].ravel(),
            window * np.arange(len(window_indices) + 1),
        )
        equals_next = pc.equal(contents[1:], contents[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_repeated[window_indices[1:][equals_next]] = is_repeated[
            window_indices[:-1][equals_next]
        ] = True

    starts, ends = find_true_runs(is_repeated, window_bounds)
    segment_indices = np.searchsorted(window_bounds, starts, "right") - 1
    spans = {
        "start": starts - window_bounds[segment_indices],
        "end": ends + window - 1 - window_bounds[segment_indices],
    }
    return pa.table(
        {name: shard[name].take(segment_indices) for name in _SEGMENT} | spans
    )


def _remove_byte_spans(batches: Batches) -> Batches:
    for chunk in chunk_text_batches(batches, _CUT_BYTES):
        data, bounds = unpack_binary(chunk["text"])
        row_indices, starts, ends = flatten_spans(chunk["spans"])
        deduplicated_texts = remove_spans(
            data, bounds, bounds[row_indices] + starts, bounds[row_indices] + ends
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(bounds),
                "spans": chunk["spans"],
                "kept": deduplicated_texts,
            }
        )
