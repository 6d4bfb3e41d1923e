"""Connected components and tree roots, computed in a number of passes logarithmic in the longest path length."""

from collections.abc import Callable, Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from raincheck.primitives.skew import get_hot_key_threshold, salted_join
from raincheck.sources.scratch import checkpoint, stage_as_parquet

_BATCHES_PER_CHUNK = 100
_HOT_KEYS_PER_CHUNK = 10
_GOLDEN_RATIO_BITS = 0x9E3779B97F4A7C15


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the bigint edges ``(a, b)`` with its ``component``, identified by a member node.

    Each pass contracts the connected nodes in every chunk of edges into randomly chosen leaders. A node assigned
    different leaders in different chunks creates edges between them, which form the smaller graph for the next
    pass. See Boegeholz, Brand and Todor, "In-database connected component analysis" (2020), for why it shrinks
    geometrically. Iteration stops once the edges fit in a single chunk.
    """
    max_chunk_edges = _HOT_KEYS_PER_CHUNK * get_hot_key_threshold(edges.sparkSession)
    levels = []
    for pass_number in count(1):
        edges = stage_as_parquet(edges.select("a", "b"))
        if edges.count() <= max_chunk_edges:
            merged = edges.coalesce(1).mapInArrow(
                _merge_chunks(pass_number, None), "node bigint, leader bigint"
            )
            labels = stage_as_parquet(merged.withColumnRenamed("leader", "component"))
            break
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        # Co-locate each node's edges. Rebalancing splits them if they are too many for one task.
        chunks = symmetric_edges.hint("rebalance", "a").sortWithinPartitions("a")
        merged = chunks.mapInArrow(
            _merge_chunks(pass_number, _BATCHES_PER_CHUNK), "node bigint, leader bigint"
        )
        merged = checkpoint(
            merged.withColumn(
                "component", F.min("leader").over(Window.partitionBy("node"))
            )
        )
        levels.append(merged.select("node", "component").distinct())
        edges = (
            merged.filter("leader != component")
            .selectExpr("leader AS a", "component AS b")
            .distinct()
        )

    for level in reversed(levels):
        parent_labels = labels.selectExpr("node AS component", "component AS final")
        joined = salted_join(
            level, parent_labels, ["component"], "left", spread_by=["node"]
        )
        labels = stage_as_parquet(
            joined.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels


def _merge_chunks(
    pass_number: int, batches_per_chunk: int | None
) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function for one pass. It is a closure, so executors need not install this package."""
    hash_multiplier = np.uint64(pow(_GOLDEN_RATIO_BITS, pass_number, 2**64))

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            nodes = np.concatenate(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            _, first_idx, inverse = np.unique(
                nodes.view(np.uint64) * hash_multiplier,
                return_index=True,
                return_inverse=True,
            )
            leader = np.arange(len(first_idx))
            a, b = inverse.reshape(2, -1)
            while (a != b).any():
                np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
                while (leader[leader] != leader).any():
                    leader = leader[leader]
                a, b = leader[a], leader[b]
            yield pa.record_batch(
                {"node": nodes[first_idx], "leader": nodes[first_idx][leader]}
            )

    return merge_batches


def trace_roots(edges: DataFrame) -> DataFrame:
    """Resolve each node's ``root`` and ``depth`` from ``(node, parent)`` edges, one per node.

    Nodes whose path leads into a cycle are dropped. Only internal nodes are traversed, and a tree with a high
    branching factor has few of them. Every node then derives its result from its parent's.
    """
    internal_nodes = edges.selectExpr("parent AS node").distinct()
    parent_roots = _find_roots_by_pointer_jumping(
        edges.join(internal_nodes, "node", "left_semi")
    ).withColumnRenamed("node", "parent")
    return (
        salted_join(edges, parent_roots, ["parent"], "left", spread_by=["node"])
        .filter("done IS NOT FALSE")
        .selectExpr(
            "node", "coalesce(root, parent) AS root", "coalesce(depth, 0) + 1 AS depth"
        )
    )


def _find_roots_by_pointer_jumping(edges: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth``, which are valid only where ``done`` is true.

    Every pass doubles the distance covered by unresolved nodes. Once no node resolves at the full distance,
    no longer path exists and the remaining nodes lead into cycles.
    """
    edges = stage_as_parquet(edges)
    non_roots = edges.selectExpr("node AS parent", "false AS done")
    paths = salted_join(edges, non_roots, ["parent"], "left", spread_by=["node"])
    paths = paths.selectExpr(
        "node", "parent AS root", "1L AS depth", "done IS NULL AS done"
    )
    for pass_number in count():
        metrics = Observation()
        paths = stage_as_parquet(
            paths.hint("rebalance").observe(
                metrics, F.expr("max(if(done, depth, 0)) AS deepest")
            )
        )
        if (metrics.get["deepest"] or 0) < 2**pass_number:
            return paths
        next_hops = paths.selectExpr(
            "node AS root", "root AS next", "depth AS more", "done"
        )
        extended = salted_join(
            paths.filter("NOT done").drop("done"),
            next_hops,
            ["root"],
            spread_by=["node"],
        )
        paths = paths.filter("done").union(
            extended.selectExpr("node", "next", "depth + more", "done")
        )
