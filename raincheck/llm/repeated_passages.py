"""Cross-document deduplication of repeated word sequences using suffix automata.

Documents are split into overlapping **passages**. Reference passages are grouped into shards of bounded size, a
suffix automaton is built per shard, and passages are streamed through it to compute their matching statistics.

Matching every passage against every shard would be quadratic, so word-window hashes are first used to generate
**routes**: candidate pairs of a passage and an earlier passage it may match. Only the automata, which compare the
actual words, decide what is removed. The most frequently referenced passages are broadcast as one shard, so
boilerplate is matched map-side. The other shards are replicated only to the tasks that need them and are never
collected on a single machine.
"""

from collections.abc import Iterable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.llm.arrays import (
    Batches,
    partition_by_hash,
    find_first_occurrences,
    mix64,
    pack_binary,
    concat_ranges,
    lengths_to_row_indices,
    chunk_text_batches,
    unpack_binary,
    hash_windows,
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
from raincheck.llm.suffix_automaton import (
    Automaton,
    build_automaton,
    find_matched_spans,
)
from raincheck.llm.words import hash_words, find_word_spans
from raincheck.primitives.skew import salted_join
from raincheck.sources.scratch import keeps_only_result, stage_as_parquet

PASSAGE_WINDOWS = 256

# A mark is a window hash with the passage's slot packed into the low bits. The slot is the passage's index within its
# document. In very large documents slots wrap around, and passages that share a slot also share all of its routes.
_SLOT_BITS = 16
_NUM_SLOTS = 2**_SLOT_BITS

_ROUTE_COLUMNS = ["doc_id", "slot", "source_id", "source_slot"]
_PASSAGE = _ROUTE_COLUMNS[:2]
_SOURCE = _ROUTE_COLUMNS[2:]
_KEY_SCHEMA = "key struct<doc_id: bigint, text_hash: bigint>"
_CELLS_SCHEMA = "bucket int, marks binary, doc_ids binary, routes binary"
_MATCH_SCHEMA = f"{_KEY_SCHEMA}, start bigint, end bigint"

_CHUNK_BYTES = 2**22
_BUCKET_BYTES = 2**23
_BROADCAST_PASSAGE_BYTES = 2**14
_STREAMED_PER_REFERENCE = 16


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, shard_passages: int = 400
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also occurs in a document with a smaller id.

    Words are compared without normalization, and the first document containing a passage keeps it. Repeats within a
    document are not removed.

    Returns one row per input row: ``doc_id``, ``n_words``, the maximal removed ``spans`` as word offsets, and the
    ``kept`` text, without the removed words and their trailing whitespace. Null text is treated as empty. Rows with
    the same id are not deduplicated against each other, and rows with a null id neither lose words nor serve as
    references. Empty input returns no rows.

    :param shard_passages: approximate number of reference passages per automaton, and the maximum number to broadcast.
        Does not affect the result.
    """
    texts_with_spans = join_texts_with_spans(
        docs, _find_spans(docs, min_words, shard_passages)
    )
    deduplicated = map_batches(
        texts_with_spans,
        _remove_word_spans,
        f"doc_id bigint, n_words bigint, spans {SPANS_SCHEMA}, kept binary",
    )
    return deduplicated.withColumn("kept", F.col("kept").cast("string"))


@keeps_only_result
def _find_spans(docs: DataFrame, window: int, shard_passages: int) -> DataFrame:
    texts = (
        docs.select(document_key(docs), text_bytes(docs))
        .select("*", "key.doc_id")
        .where("doc_id IS NOT NULL")
    )
    routes = stage_as_parquet(_routes(texts, window))
    passages = stage_large_rows(_get_routed_passages(texts, routes, window))
    route_counts = routes.groupBy(*_SOURCE).agg(F.count("*").alias("demand"))
    references = passages.selectExpr(
        "doc_id AS source_id", "slot AS source_slot", "text AS reference"
    )
    sizes = references.groupBy(*_SOURCE).agg(
        F.sum(F.length("reference")).alias("n_bytes")
    )
    sources = stage_as_parquet(route_counts.join(sizes, _SOURCE))

    small_sources = sources.where(F.col("n_bytes") <= _BROADCAST_PASSAGE_BYTES)
    hot_keys = F.broadcast(
        stage_as_parquet(
            small_sources.orderBy(F.desc("demand"), *_SOURCE)
            .limit(shard_passages)
            .select(*_SOURCE)
        )
    )
    broadcast_matches = _match_by_broadcast(
        passages.join(routes.join(hot_keys, _SOURCE), _PASSAGE, "left_semi"),
        references.join(hot_keys, _SOURCE),
        window,
    )
    other_references, other_routes = (
        df.join(hot_keys, _SOURCE, "left_anti") for df in (references, routes)
    )
    sharded_matches = _match_by_shard(
        passages,
        other_routes,
        other_references,
        window,
        sources.count(),
        shard_passages,
    )
    return merge_spans(broadcast_matches.union(sharded_matches))


def _routes(texts: DataFrame, window: int) -> DataFrame:
    """For each window seen in an earlier document, pair its passage with one earlier passage that contains it."""
    n_buckets = estimate_num_partitions(texts, _BUCKET_BYTES)
    partition_windows = partial(_partition_windows, window=window, n_buckets=n_buckets)
    return (
        map_batches(texts.select("doc_id", "text"), partition_windows, _CELLS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(lambda cells: _route_bucket(cells, n_buckets), _CELLS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            _unpack_routes, ", ".join(f"{name} bigint" for name in _ROUTE_COLUMNS)
        )
    )


def _partition_windows(batches: Batches, window: int, n_buckets: int) -> Batches:
    """Hash-partition the windows of each chunk, packing them into one row (cell) per bucket.

    Windows seen in an earlier document of the same chunk are routed before the shuffle. A bucket therefore receives
    each window from at most one document per chunk, however many documents contain it.
    """
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        chunk = chunk.sort_by("doc_id")
        word_hashes, bounds = hash_words(chunk["text"])
        n_windows = np.maximum(np.diff(bounds) - window + 1, 0)
        hashes = mix64(
            hash_windows(word_hashes, window)[concat_ranges(bounds[:-1], n_windows)]
        )
        doc_ids = chunk["doc_id"].to_numpy().repeat(n_windows)
        slots = concat_ranges(0, n_windows) // PASSAGE_WINDOWS % _NUM_SLOTS

        codes = pd.factorize(hashes)[0]
        first_idx = find_first_occurrences(codes)[codes]
        is_later_doc = doc_ids > doc_ids[first_idx]
        routes = np.stack(
            [
                doc_ids[is_later_doc],
                slots[is_later_doc],
                doc_ids[first_idx[is_later_doc]],
                slots[first_idx[is_later_doc]],
            ],
            axis=1,
        )
        yield _partition_routes(routes, n_buckets)

        emit_mask = first_idx == np.arange(len(first_idx))
        repeat_idx = np.flatnonzero(~emit_mask & ~is_later_doc)
        emit_mask[
            repeat_idx[
                np.unique(
                    codes[repeat_idx] * _NUM_SLOTS + slots[repeat_idx],
                    return_index=True,
                )[1]
            ]
        ] = True
        marks = hashes[emit_mask] >> _SLOT_BITS << _SLOT_BITS | slots[emit_mask].astype(
            np.uint64
        )
        order, buckets, bucket_bounds = partition_by_hash(hashes[emit_mask], n_buckets)
        yield _build_cell_batch(
            buckets,
            marks=pack_binary(marks[order], bucket_bounds),
            doc_ids=pack_binary(doc_ids[emit_mask][order], bucket_bounds),
        )


def _build_cell_batch(buckets: np.ndarray, **columns: pa.Array) -> pa.RecordBatch:
    empty_column = pa.repeat(b"", len(buckets))
    return pa.record_batch(
        {
            "bucket": buckets,
            "marks": empty_column,
            "doc_ids": empty_column,
            "routes": empty_column,
        }
        | columns
    )


def _partition_routes(routes: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Deduplicate the rows of a route matrix and hash-partition them by document id."""
    routes = pd.DataFrame(routes).drop_duplicates().to_numpy()
    order, buckets, bucket_bounds = partition_by_hash(
        mix64(routes[:, 0].astype(np.uint64)), n_buckets
    )
    return _build_cell_batch(
        buckets,
        routes=pack_binary(routes[order].ravel(), len(_ROUTE_COLUMNS) * bucket_bounds),
    )


def _extract_route_matrix(cells: pa.Table) -> np.ndarray:
    return unpack_binary(cells["routes"], np.int64)[0].reshape(-1, len(_ROUTE_COLUMNS))


def _unpack_routes(cells: pa.Table) -> pa.Table:
    return pa.Table.from_pandas(
        pd.DataFrame(
            _extract_route_matrix(cells), columns=_ROUTE_COLUMNS
        ).drop_duplicates(),
        preserve_index=False,
    )


def _route_bucket(cells: pa.Table, n_buckets: int) -> pa.Table:
    marks = unpack_binary(cells["marks"], np.int64)[0]
    doc_ids = unpack_binary(cells["doc_ids"], np.int64)[0]
    codes, unique_hashes = pd.factorize(marks >> _SLOT_BITS)
    is_shared = np.bincount(codes)[codes] > 1
    codes = codes[is_shared]
    doc_ids = doc_ids[is_shared]
    slots = marks[is_shared] % _NUM_SLOTS

    first_doc, first_slot = np.full((2, len(unique_hashes)), np.iinfo(np.int64).max)
    np.minimum.at(first_doc, codes, doc_ids)
    is_later_doc = doc_ids > first_doc[codes]
    np.minimum.at(first_slot, codes[~is_later_doc], slots[~is_later_doc])
    new_routes = np.stack(
        [
            doc_ids[is_later_doc],
            slots[is_later_doc],
            first_doc[codes[is_later_doc]],
            first_slot[codes[is_later_doc]],
        ],
        axis=1,
    )
    return pa.table(
        _partition_routes(
            np.vstack([new_routes, _extract_route_matrix(cells)]), n_buckets
        )
    )


def _get_routed_passages(texts: DataFrame, routes: DataFrame, window: int) -> DataFrame:
    """Return the passages on either side of a route, each with its word offset in the document as ``origin``."""
    endpoints = routes.selectExpr(
        "stack(2, doc_id, slot, source_id, source_slot) AS (doc_id, slot)"
    )
    slots_by_doc = endpoints.groupBy("doc_id").agg(F.collect_set("slot").alias("slots"))
    schema = f"{_KEY_SCHEMA}, slot bigint, origin bigint, text binary"
    passages = map_batches(
        texts.join(slots_by_doc, "doc_id"),
        partial(_extract_passages, window=window),
        schema,
    )
    return passages.dropDuplicates(["key", "origin"]).select("*", "key.doc_id")


def _extract_passages(batches: Batches, window: int) -> Batches:
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        data, bounds = unpack_binary(chunk["text"])
        starts, ends, word_bounds = find_word_spans(data, bounds)
        n_passages = np.maximum(
            (np.diff(word_bounds) - window) // PASSAGE_WINDOWS + 1, 0
        )
        row_idx = lengths_to_row_indices(n_passages)
        passage_idx = concat_ranges(0, n_passages)
        slot_row_idx = lengths_to_row_indices(chunk["slots"].value_lengths().to_numpy())
        is_routed = np.isin(
            row_idx * _NUM_SLOTS + passage_idx % _NUM_SLOTS,
            slot_row_idx * _NUM_SLOTS + chunk["slots"].flatten().to_numpy(),
        )
        row_idx = row_idx[is_routed]
        passage_idx = passage_idx[is_routed]

        first_word = word_bounds[row_idx] + passage_idx * PASSAGE_WINDOWS
        last_word = (
            np.minimum(
                first_word + PASSAGE_WINDOWS + window - 1, word_bounds[row_idx + 1]
            )
            - 1
        )
        passage_texts = [
            data[start:end].tobytes()
            for start, end in zip(starts[first_word], ends[last_word])
        ]
        yield pa.record_batch(
            {
                "key": chunk["key"].take(row_idx),
                "slot": passage_idx % _NUM_SLOTS,
                "origin": passage_idx * PASSAGE_WINDOWS,
                "text": pa.array(passage_texts, pa.binary()),
            }
        )


def _match_by_broadcast(
    passages: DataFrame, references: DataFrame, window: int
) -> DataFrame:
    """Match passages against one broadcast shard, bounded in both reference count and bytes per reference."""
    broadcast_automaton = passages.sparkSession.sparkContext.broadcast(
        tuple(_build_reference_automaton(references.toArrow()))
    )

    def match_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield from _match_passages(
                pa.table(batch), Automaton(*broadcast_automaton.value), window
            ).to_batches()

    return map_batches(
        passages.select("key", "origin", "text"), match_batches, _MATCH_SCHEMA
    )


def _match_by_shard(
    passages: DataFrame,
    routes: DataFrame,
    references: DataFrame,
    window: int,
    n_references: int,
    shard_passages: int,
) -> DataFrame:
    """Match passages against the shards they are routed to. Hot shards are replicated and their passages salted."""
    shard_id = F.pmod(
        F.xxhash64("source_id", F.expr("source_slot div 8")),
        F.lit(n_references // shard_passages + 1),
    )
    assignments = stage_as_parquet(
        routes.select(*_PASSAGE, shard_id.alias("shard")).distinct()
    )
    n_copies = F.ceil(F.count("*") / (_STREAMED_PER_REFERENCE * shard_passages))
    copy_counts = stage_as_parquet(
        assignments.groupBy("shard").agg(n_copies.alias("n_copies"))
    )
    salted_passages = (
        salted_join(assignments, copy_counts, ["shard"], spread_by=_PASSAGE)
        .join(passages, _PASSAGE)
        .select(
            "shard",
            F.pmod(F.xxhash64(*_PASSAGE), "n_copies").alias("copy"),
            "key",
            "origin",
            "text",
        )
    )
    replicated_shards = (
        references.withColumn("shard", shard_id)
        .join(copy_counts, "shard")
        .selectExpr(
            "shard AS shard",
            "explode(sequence(0L, n_copies - 1)) AS copy",
            "source_id",
            "reference",
        )
    )
    cogrouped = salted_passages.groupBy("shard", "copy").cogroup(
        replicated_shards.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(
        lambda passage_group, shard: _match_passages(
            passage_group, _build_reference_automaton(shard), window
        ),
        _MATCH_SCHEMA,
    )


def _build_reference_automaton(references: pa.Table) -> Automaton:
    return build_automaton(
        zip(references["source_id"].to_pylist(), _split_words(references["reference"]))
    )


def _split_words(texts: pa.ChunkedArray) -> Iterable[list[bytes]]:
    return map(bytes.split, texts.to_pylist())


def _match_passages(passages: pa.Table, automaton: Automaton, window: int) -> pa.Table:
    matches = [
        (row, start, end)
        for row, (key, words) in enumerate(
            zip(passages["key"].to_pylist(), _split_words(passages["text"]))
        )
        for start, end in find_matched_spans(automaton, words, key["doc_id"], window)
    ]
    rows, starts, ends = np.array(matches, np.int64).reshape(-1, 3).T
    passage_offsets = passages["origin"].to_numpy()[rows]
    return pa.table(
        {
            "key": passages["key"].take(rows),
            "start": passage_offsets + starts,
            "end": passage_offsets + ends,
        }
    )


def _remove_word_spans(batches: Batches) -> Batches:
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        data, bounds = unpack_binary(chunk["text"])
        starts, _, word_bounds = find_word_spans(data, bounds)
        starts = np.append(starts, len(data))
        row_idx, span_starts, span_ends = flatten_spans(chunk["spans"])
        ends = np.minimum(starts[word_bounds[row_idx] + span_ends], bounds[row_idx + 1])
        deduplicated_texts = remove_spans(
            data, bounds, starts[word_bounds[row_idx] + span_starts], ends
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(word_bounds),
                "spans": chunk["spans"],
                "kept": deduplicated_texts,
            }
        )
