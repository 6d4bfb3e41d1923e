"""LSH blocking: group vectors into neighbourhoods that keep similar pairs together, without shuffling the vectors.

Random hyperplanes hash the vectors into small **cells** (LSH buckets), across enough independent hash **tables** that
a similar pair collides with high probability. Only a 256-bit SimHash **sketch** of each vector is shuffled. Vectors
in the same cell are linked unless the Hamming distance between their sketches is too large, and each connected
component is a **neighbourhood**. False positive edges add work to the search within neighbourhoods, but never change
its result.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.llm.arrays import (
    Batches,
    partition_by_hash,
    find_equal_runs,
    mix64,
    pack_binary,
    concat_ranges,
    lengths_to_row_indices,
    unpack_binary,
)
from raincheck.llm.binary_codes import rescale_vectors
from raincheck.llm.corpus import map_batches
from raincheck.primitives.graph import connected_components
from raincheck.primitives.rows import union_all
from raincheck.primitives.skew import get_hot_key_threshold
from raincheck.sources.scratch import keeps_only_result

_SKETCH_BITS = 256
_SKETCH_WORDS = _SKETCH_BITS // 64
_TABLES_PER_PASS = 12
_ENTRIES_PER_PARTITION = 2**18
_MAX_PAIRS_PER_CHUNK = 2**20
_SAMPLED_ROWS_PER_HOT_CELL = 50


def split_by_dimension(batches: Batches) -> Batches:
    """Split batches so that all vectors in a batch have the same ``dimension``."""
    for batch in batches:
        dimensions = batch["dimension"].to_numpy()
        yield from (
            batch.filter(dimensions == dimension) for dimension in np.unique(dimensions)
        )


def unpack_vectors(nodes: pa.RecordBatch) -> np.ndarray:
    """Unpack the ``vector`` column (``dimension`` packed floats or doubles per row) into a rescaled matrix."""
    data = unpack_binary(nodes["vector"])[0].reshape(nodes.num_rows, -1)
    dimension = nodes["dimension"][0].as_py()
    return rescale_vectors(data.view(f"f{data.shape[1] // dimension}"))


def compute_sketches(matrix: np.ndarray, seed: int) -> np.ndarray:
    """Compute each vector's SimHash sketch as a row of 64-bit words."""
    planes = np.random.default_rng([seed, 0, 1]).standard_normal(
        (_SKETCH_BITS, matrix.shape[1])
    )
    return np.packbits(matrix @ planes.T > 0, axis=1).view(np.uint64)


def compute_lsh_cells(
    matrix: np.ndarray, n_planes: np.ndarray, table_index: int, seed: int
) -> np.ndarray:
    """Compute each vector's cell in one LSH table by packing the signs of its ``n_planes`` random projections."""
    planes = np.random.default_rng([seed, table_index + 1]).standard_normal(
        (n_planes.max(), matrix.shape[1])
    )
    sign_bits = np.zeros((len(matrix), 64), bool)
    sign_bits[:, : len(planes)] = matrix @ planes.T > 0
    return np.packbits(sign_bits, bitorder="little").view("<i8") & ((1 << n_planes) - 1)


def max_hamming_distance(bit_match_prob: float, miss_chance: float) -> int:
    """Return the smallest Hamming distance that two sketches exceed with probability at most ``miss_chance``."""
    binomial_pmf = (
        math.comb(_SKETCH_BITS, k)
        * bit_match_prob**k
        * (1 - bit_match_prob) ** (_SKETCH_BITS - k)
        for k in range(_SKETCH_BITS)
    )
    return sum(tail_prob > miss_chance for tail_prob in accumulate(binomial_pmf))


def merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components in ``roots`` along edges ``(a, b)`` and return the smallest node in each node's component."""
    roots = roots.copy()
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


@keeps_only_result
def neighbourhoods(
    nodes: DataFrame, max_differences: int, crowd: int, seed: int
) -> DataFrame:
    """Assign a ``neighbourhood`` to each ``node`` with a candidate match of the same ``label`` and ``dimension``.

    :param nodes: must also have ``vector`` and ``sketch`` columns, and the per-label ``n_planes`` and ``n_tables``.
        Node ids must be non-negative.
    :param max_differences: maximum Hamming distance between the sketches of a similar pair.
    :param crowd: maximum number of outliers (members far from the cell's representative sketch) to compare pairwise.
        Above this, all members of the cell are linked.
    """
    n_nodes, n_tables = nodes.agg(F.count("*"), F.max("n_tables")).first()
    nodes = nodes.select(
        "node",
        F.xxhash64("label", "dimension").alias("space"),
        "dimension",
        "vector",
        "sketch",
        "n_planes",
        "n_tables",
    )
    tables = range(n_tables or 1)
    hot_cells = _find_hot_cells(nodes, tables, seed)
    n_parts = max(
        n_nodes * _TABLES_PER_PASS // _ENTRIES_PER_PARTITION,
        nodes.sparkSession.sparkContext.defaultParallelism,
    )

    @keeps_only_result
    def build_pass_edges(nodes_df: DataFrame, first_table: int) -> DataFrame:
        partition_entries = partial(
            _partition_cell_entries,
            tables=tables[first_table : first_table + _TABLES_PER_PASS],
            seed=seed,
            hot=hot_cells,
            n_parts=n_parts,
        )
        return (
            map_batches(
                nodes_df.filter(F.col("n_tables") > first_table),
                partition_entries,
                "part int, entries binary",
            )
            .repartition(n_parts, "part")
            .groupBy("part")
            .applyInArrow(
                lambda partition: _build_spanning_edges(
                    partition, max_differences, crowd, hot_cells
                ),
                "a bigint, b bigint",
            )
            .distinct()
        )

    edges = union_all(
        build_pass_edges(nodes, first_table)
        for first_table in tables[::_TABLES_PER_PASS]
    ).distinct()
    return (
        connected_components(edges)
        .filter("node >= 0")
        .withColumnRenamed("component", "neighbourhood")
    )


def _assign_cells(
    nodes: pa.RecordBatch, tables: range, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and cell ids for each table. Cell ids are negative to avoid colliding with node ids."""
    matrix = unpack_vectors(nodes)
    n_planes = nodes["n_planes"].to_numpy()
    spaces = nodes["space"].to_numpy().view(np.uint64)
    cells = np.stack(
        [
            mix64(spaces + t)
            ^ compute_lsh_cells(matrix, n_planes, t, seed).view(np.uint64)
            for t in tables
        ]
    )
    in_table = np.array(tables)[:, None] < nodes["n_tables"].to_numpy()
    return in_table.nonzero()[1], (mix64(cells[in_table]) | 2**63).view(np.int64)


def _find_hot_cells(nodes: DataFrame, tables: range, seed: int) -> np.ndarray:
    """Find the cells that are too large for a single task, estimating their sizes from a sample."""

    def emit_cell_ids(batches: Batches) -> Batches:
        for batch in split_by_dimension(batches):
            yield pa.record_batch({"cell": _assign_cells(batch, tables, seed)[1]})

    threshold = get_hot_key_threshold(nodes.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_CELL / threshold)
    counts = (
        map_batches(nodes.sample(fraction, seed=0), emit_cell_ids, "cell bigint")
        .groupBy("cell")
        .count()
    )
    return np.array(
        [
            row.cell
            for row in counts.filter(F.col("count") >= threshold * fraction).collect()
        ],
        np.int64,
    )


def _partition_cell_entries(
    batches: Batches, tables: range, seed: int, hot: np.ndarray, n_parts: int
) -> Batches:
    """Hash-partition and pack (cell, node, sketch) entries by cell. Hot cells are salted across all partitions."""
    for batch in split_by_dimension(batches):
        rows, cells = _assign_cells(batch, tables, seed)
        nodes = batch["node"].to_numpy()
        partition_keys = np.where(np.isin(cells, hot), cells + nodes[rows], cells)
        order, partition_ids, bounds = partition_by_hash(
            partition_keys.view(np.uint64), n_parts
        )
        sketches = unpack_binary(batch["sketch"], np.int64)[0].reshape(
            -1, _SKETCH_WORDS
        )
        entries = np.column_stack([nodes, nodes, sketches]).take(rows[order], axis=0)
        entries[:, 0] = cells[order]
        yield pa.record_batch(
            {
                "part": partition_ids,
                "entries": pack_binary(entries.ravel(), bounds * entries.shape[1]),
            }
        )


def _build_spanning_edges(
    partition: pa.Table, max_differences: int, crowd: int, hot: np.ndarray
) -> pa.Table:
    """Build edges that connect all candidate pairs in a partition's cells, with at most one edge per member.

    Members close to their cell's representative sketch are linked directly, to avoid comparing near duplicates pairwise.
    """
    entries = unpack_binary(partition["entries"], np.int64)[0].reshape(
        -1, 2 + _SKETCH_WORDS
    )
    columns = entries.take(entries[:, 0].argsort(), axis=0).T.copy()
    cells, nodes, sketch_words = columns[0], columns[1], columns[2:].view(np.uint64)
    starts, sizes = find_equal_runs(cells)
    cell_indices = lengths_to_row_indices(sizes)
    is_hot = np.isin(cells[starts], hot)

    x, y, z = (
        sketch_words.take(starts + offsets, axis=1)
        for offsets in (0, sizes // 2, sizes - 1)
    )
    is_core = _popcount_at_most(
        sketch_words ^ (x & y | y & z | z & x).repeat(sizes, axis=1), max_differences
    )
    is_core |= (is_hot | (np.bincount(cell_indices, ~is_core) > crowd))[cell_indices]
    core_rows = np.flatnonzero(is_core)
    core_starts, core_sizes = find_equal_runs(cell_indices[core_rows])
    roots = np.arange(len(nodes))
    roots[core_rows] = core_rows[core_starts].repeat(core_sizes)

    outliers_first = np.argsort(2 * cell_indices + is_core, kind="stable")
    outliers, sketch_words = np.flatnonzero(
        ~is_core[outliers_first]
    ), sketch_words.take(outliers_first, axis=1)
    for a, b in _iter_successor_pairs(
        outliers, (starts + sizes)[cell_indices[outliers]] - outliers - 1
    ):
        is_close = _popcount_at_most(
            (word[a] ^ word[b] for word in sketch_words), max_differences
        )
        roots = merge_components(
            roots, outliers_first[a[is_close]], outliers_first[b[is_close]]
        )

    component_ids = nodes.copy()
    np.minimum.at(component_ids, roots, nodes)
    # A hot cell is salted across partitions, so use its cell id as a shared node to reconnect its members.
    component_ids[starts[is_hot]] = cells[starts[is_hot]]
    return pa.table({"a": nodes, "b": component_ids[roots]}).filter(
        nodes != component_ids[roots]
    )


def _popcount_at_most(
    words: Iterator[np.ndarray] | np.ndarray, limit: int
) -> np.ndarray:
    return sum(np.bitwise_count(word).astype(np.uint16) for word in words) <= limit


def _iter_successor_pairs(
    indices: np.ndarray, n_successors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each index with the next ``n_successors`` integers, yielding the pairs in chunks of bounded size."""
    split_points = find_equal_runs(n_successors.cumsum() // _MAX_PAIRS_PER_CHUNK)[0][1:]
    for chunk, counts in zip(
        np.split(indices, split_points), np.split(n_successors, split_points)
    ):
        yield chunk.repeat(counts), concat_ranges(chunk + 1, counts)
