"""Cluster near-duplicate documents using similarity sketches, LSH banding and exact verification.

Documents with identical shingle sets are collapsed into one node. Nodes whose sketches match in a band share a
**bucket**, and any two nodes in a bucket are a candidate pair. Only the connected components are needed, so buckets
are never expanded into all pairs. Instead, each round compares a bucket's nodes with a few **pivots** and then removes
those pivots, until a single component remains. One pivot resolves most duplicate clusters.

In buckets dominated by boilerplate text, counting the shingles each node shares with any other component prunes
nearly all candidates. Nodes just below the similarity threshold for their cluster must each become a pivot; in that
case a compact bitmap filter avoids nearly all full set comparisons.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from raincheck.llm.arrays import Batches, to_list_array, chunk_text_batches
from raincheck.llm.corpus import (
    LARGE_ROW_PARQUET_OPTIONS,
    document_key,
    map_batches,
    text_bytes,
)
from raincheck.llm.similarity_sketch import (
    compute_band_keys,
    build_parity_bitmaps,
    build_shingle_sets,
    sketch_sets,
)
from raincheck.primitives.graph import connected_components
from raincheck.primitives.rows import first_per_group
from raincheck.primitives.skew import salted_join
from raincheck.sources.scratch import keeps_only_result, stage_as_parquet

_CHUNK_BYTES = 2**21
_HOT_BUCKET_THRESHOLD = 32
_PIVOT_GROWTH_FACTOR = 32
_BITMAP_WORDS = 16


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame,
    min_percent: int = 75,
    shingle_words: int = 5,
    n_bands: int = 32,
    rows_per_band: int = 4,
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Every match is verified against the full sets of 64-bit shingle hashes. With the default banding, the false
    negative probability is about 5e-6 for a pair at the threshold and 5e-8 for a pair with similarity 0.8.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the cluster),
    ``kept`` (whether the row has that ID), the row's ``key``, and ``leader`` (the key of the cluster representative).
    Null texts and texts without words never match. Rows with duplicate IDs are compared as usual. ``component_id`` is
    null only if every ID in the cluster is null. Empty input returns no rows.
    """
    texts = docs.select(document_key(docs), text_bytes(docs))
    sketch_fn = partial(
        _sketch_batches,
        shingle_words=shingle_words,
        n_bands=n_bands,
        rows_per_band=rows_per_band,
    )
    schema = "key struct<doc_id: bigint, text_hash: bigint>, size bigint, digest binary, buckets array<bigint>"
    sketched_docs = stage_as_parquet(
        map_batches(texts, sketch_fn, schema).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    canonical_doc = F.min(
        F.struct(
            F.isnull("key.doc_id").alias("nameless"), "key", "node", "size", "buckets"
        )
    )
    nodes = stage_as_parquet(
        sketched_docs.filter("size > 0")
        .groupBy("digest")
        .agg(canonical_doc.alias("first"))
        .select("digest", "first.*")
    )

    members = stage_as_parquet(_find_candidate_buckets(nodes))
    candidates = nodes.select("node", "key").join(
        members.select("node").distinct(), "node"
    )
    candidate_texts = (
        texts.dropDuplicates(["key"]).join(candidates, "key").select("node", "text")
    )
    shingle_fn = partial(_shingle_batches, shingle_words=shingle_words)
    shingle_sets = stage_as_parquet(
        map_batches(
            candidate_texts,
            shingle_fn,
            "node bigint, shingles array<bigint>, bitmap array<bigint>",
        ),
        LARGE_ROW_PARQUET_OPTIONS,
    )

    clustered_nodes = _with_component_labels(
        nodes.drop("buckets"),
        _find_connected_components(members, shingle_sets, min_percent),
    )
    representatives = clustered_nodes.groupBy("component").agg(
        F.min(F.struct("nameless", "key"))["key"].alias("leader")
    )
    representative_by_digest = salted_join(
        clustered_nodes, representatives, ["component"], spread_by=["node"]
    ).select("digest", "leader")
    return (
        salted_join(
            sketched_docs,
            representative_by_digest,
            ["digest"],
            "left",
            spread_by=["node"],
        )
        .withColumn("leader", F.coalesce("leader", "key"))
        .selectExpr(
            "key.doc_id",
            "size AS n_shingles",
            "leader.doc_id AS component_id",
            "key.doc_id <=> leader.doc_id AS kept",
            "key",
            "leader",
        )
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep the row with the smallest ID in each ``near_duplicate_groups`` cluster, preserving all columns.

    Documents without words are deduplicated only when both their ID and text are identical.
    """
    representative_keys = (
        near_duplicate_groups(docs, **kwargs).filter("key = leader").select("key")
    )
    keyed_docs = docs.select(document_key(docs), F.struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(representative_keys, "key", "left_semi")
        .select("row.*")
    )


def _sketch_batches(
    batches: Batches, shingle_words: int, n_bands: int, rows_per_band: int
) -> Batches:
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        shingles, offsets = build_shingle_sets(chunk["text"], shingle_words)
        band_keys = compute_band_keys(
            sketch_sets(shingles, offsets, n_bands * rows_per_band), rows_per_band
        )
        digests = [
            xxh3_128_digest(shingles[start:end].tobytes())
            for start, end in zip(offsets[:-1], offsets[1:])
        ]
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "size": np.diff(offsets),
                "digest": pa.array(digests, pa.binary()),
                "buckets": to_list_array(
                    band_keys.view(np.int64).ravel(), n_bands * np.arange(len(offsets))
                ),
            }
        )


def _shingle_batches(batches: Batches, shingle_words: int) -> Batches:
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        shingles, offsets = build_shingle_sets(chunk["text"], shingle_words)
        bitmaps = build_parity_bitmaps(shingles, offsets, _BITMAP_WORDS)
        yield pa.record_batch(
            {
                "node": chunk["node"],
                "shingles": to_list_array(shingles.view(np.int64), offsets),
                "bitmap": to_list_array(
                    bitmaps.view(np.int64).ravel(),
                    _BITMAP_WORDS * np.arange(len(offsets)),
                ),
            }
        )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, with each bucket's smallest shingle set as its initial ``pivot``."""
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    pivot = F.min_by("node", F.shiftleft("size", 32) + F.hash("node"))
    buckets = members.groupBy("bucket").agg(
        pivot.alias("pivot"), F.count("*").alias("n")
    )
    return salted_join(
        members, buckets.filter("n > 1").drop("n"), ["bucket"], spread_by=["node"]
    )


def _find_connected_components(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the ``component`` of every ``node`` that has a match in at least one of its buckets."""
    members = members.filter("node != pivot")
    components = connected_components(
        _verify_candidate_pairs(
            members.selectExpr("node AS a", "pivot AS b"), shingle_sets, min_percent
        )
    )
    members = stage_as_parquet(
        _find_unresolved_members(
            members.selectExpr("bucket", "node", "size", "size AS shared"),
            components,
            min_percent,
        )
    )
    if members.isEmpty():
        return components

    overlap_counts = stage_as_parquet(
        _count_shared_shingles(members, shingle_sets).filter(
            f"100 * shared >= {min_percent} * size"
        )
    )
    shingle_sets = stage_as_parquet(
        shingle_sets.join(overlap_counts, "node"), LARGE_ROW_PARQUET_OPTIONS
    )
    candidates = shingle_sets.drop("shingles")
    # A large cluster creates a hot bucket in every band. Merge them so each member is compared with a pivot only once.
    merged_bucket = F.expr("if(crowded, xxhash64(largest), bucket) AS bucket")
    members = members.select(merged_bucket, "node").distinct().join(candidates, "node")
    for iteration in count():
        members = stage_as_parquet(
            _find_unresolved_members(members, components, min_percent)
        )
        if members.isEmpty():
            return components
        # Hot buckets start with their centre as the only pivot, as it usually matches all the initial pivot missed.
        extra_pivots = members.filter(
            f"component != largest AND ({iteration} > 0 OR NOT crowded)"
        )
        extra_pivots = first_per_group(
            extra_pivots,
            ["bucket"],
            [F.expr("size - shared"), "node"],
            _PIVOT_GROWTH_FACTOR ** max(iteration, 1),
        )
        pivots = stage_as_parquet(extra_pivots.union(members.filter("node = centre")))
        edges = stage_as_parquet(
            _verify_candidate_pairs(
                _generate_pivot_pairs(members, pivots, min_percent),
                shingle_sets,
                min_percent,
            )
        )
        if not edges.isEmpty():
            components = connected_components(
                edges.union(components.select("node", "component"))
            )
        members = members.join(pivots, ["bucket", "node"], "left_anti").select(
            "bucket", *candidates.columns
        )


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the pairs of node ``a`` and pivot ``b`` whose exact Jaccard similarity meets the threshold."""
    pivot_sets = shingle_sets.selectExpr("node AS b", "shingles AS b_set")
    return (
        salted_join(
            stage_as_parquet(pairs.distinct()), pivot_sets, ["b"], spread_by=["a"]
        )
        .join(shingle_sets.selectExpr("node AS a", "shingles AS a_set"), "a")
        .filter(
            f"{100 + min_percent}L * size(array_intersect(a_set, b_set)) "
            f">= {min_percent}L * (size(a_set) + size(b_set))"
        )
        .select("a", "b")
    )


def _count_shared_shingles(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Count each node's shingles that occur in another component, an upper bound on the overlap of any new match."""
    nodes = members.select("node", "size", "component").distinct()
    shingles = shingle_sets.join(nodes, "node").select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        F.expr("min(component) != max(component) AS several")
    )
    shared_shingles = salted_join(
        shingles,
        shingle_flags.filter("several"),
        ["shingle"],
        "left_semi",
        spread_by=["node"],
    )
    return (
        shared_shingles.groupBy("node")
        .agg(F.count("*").alias("shared"))
        .join(nodes.drop("component"), "node")
    )


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, min_percent: int
) -> DataFrame:
    """Return the members that could still match a node from another component in their bucket.

    Each row includes ``crowded`` (whether the bucket is hot), ``largest`` (the bucket's largest component) and
    ``centre`` (the bucket's node with the fewest unshared shingles).
    """
    members = _with_component_labels(members, components)
    bucket_stats = (
        members.groupBy("bucket", "component")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(size) AS size"),
            F.expr("min(size - shared) AS unshared"),
            F.expr("min_by(node, size - shared) AS centre"),
        )
        .groupBy("bucket")
        .agg(
            F.expr("count(*) AS n_components"),
            F.expr(f"sum(n) > {_HOT_BUCKET_THRESHOLD} AS crowded"),
            F.expr("min(size) AS least_size"),
            F.expr("min(unshared) AS least_unshared"),
            F.expr("min_by(centre, unshared) AS centre"),
            F.expr("max(struct(n, component)).component AS largest"),
        )
    )
    min_union_size_sql = "size + greatest(least_unshared, least_size - shared)"
    return (
        salted_join(
            members,
            bucket_stats.filter("n_components > 1"),
            ["bucket"],
            spread_by=["node"],
        )
        .filter(f"100 * shared >= {min_percent} * ({min_union_size_sql})")
        .select(*members.columns, "crowded", "centre", "largest")
    )


def _generate_pivot_pairs(
    members: DataFrame, pivots: DataFrame, min_percent: int
) -> DataFrame:
    """Pair each member with its bucket's pivots from other components, pruning by overlap and bitmap bounds."""
    pivots = pivots.select(
        "bucket",
        F.struct("node", "component", "size", "shared", "bitmap").alias("pivot"),
    )
    hamming_distance_sql = " + ".join(
        f"bit_count(bitmap[{i}] ^ pivot.bitmap[{i}])" for i in range(_BITMAP_WORDS)
    )
    return (
        salted_join(members, pivots, ["bucket"], spread_by=["node"])
        .filter("component != pivot.component")
        .filter(
            f"{100 + min_percent} * least(shared, pivot.shared) >= {min_percent} * (size + pivot.size)"
        )
        .filter(
            f"{100 + min_percent} * ({hamming_distance_sql}) <= {100 - min_percent} * (size + pivot.size)"
        )
        .selectExpr("node AS a", "pivot.node AS b")
    )
