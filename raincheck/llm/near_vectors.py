"""Cluster near-duplicate embeddings, using binary codes with error bounds to select pairs for exact verification.

Identical vectors are collapsed into one node. Large labels are first partitioned into neighbourhoods by sketch
similarity, which prunes nodes with no similar neighbour. Whole neighbourhoods are then packed into **blocks**; a small
label forms a single block.

Within a block, random-hyperplane locality-sensitive hashing (LSH) assigns nodes to **cells**. It uses enough planes to
make a cell roughly one tile in size, and enough independent hash **tables** for a similar pair to collide with high
probability. A block is left as a single cell if hashing would not save work because it is small or consists of
near-duplicates. Cells are split into **tiles**, and each task compares two tiles. It returns a match count and one
edge per node rather than all matching pairs.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.llm.arrays import Batches, pack_binary, unpack_binary
from raincheck.llm.binary_codes import (
    encode,
    compute_error_bounds,
    estimate_cosines,
    normalize_and_rotate,
)
from raincheck.llm.corpus import map_batches
from raincheck.llm.neighbourhoods import (
    compute_lsh_cells,
    unpack_vectors,
    merge_components,
    max_hamming_distance,
    neighbourhoods,
    split_by_dimension,
    compute_sketches,
)
from raincheck.primitives.graph import connected_components
from raincheck.primitives.rows import union_all
from raincheck.primitives.skew import salted_join
from raincheck.sources.scratch import keeps_only_result, stage_as_parquet

_LABEL = ["label", "dimension"]
_BLOCK = [*_LABEL, "block"]
_CELL = [*_BLOCK, "hash_table", "cell"]
_TABLES_PER_PASS = 4
_SKETCHES_PER_CELL = 2
_MAX_PLANES = 40
_PROBE_BITS = 32


@dataclass(frozen=True)
class _SearchConfig:
    min_cosine: float
    miss_chance: float
    tile_rows: int
    seed: int

    @property
    def agreement(self) -> float:
        """Minimum probability that two similar vectors fall on the same side of a random hyperplane."""
        return 1 - max(math.acos(self.min_cosine), 1e-6) / math.pi

    @property
    def step_miss_chance(self) -> float:
        """False negative budget for each lossy stage: sketch filtering, sketch LSH and within-block LSH."""
        return self.miss_chance / 3


@keeps_only_result
def near_vector_groups(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    miss_chance: float = 1e-9,
    tile_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster ``(vec_id, embedding, label)`` rows by linking same-label pairs with cosine similarity >= ``min_cosine``.

    Every match is verified in double precision. Partitioning a label and filtering on the error bound each miss a
    similar pair with probability at most ``miss_chance``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows it matches directly),
    ``component_id`` (the smallest ID in its connected component) and ``kept`` (whether the row has that ID). A row
    never matches if its label is null, or if its vector is null, empty, all zeros or contains a null or non-finite
    value. Vectors of different dimensions are not compared. Duplicate rows match each other. ``component_id`` is null
    only if every ID in the component is null. Empty input returns no rows.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    search = _SearchConfig(min_cosine, miss_chance, tile_rows, seed)
    packed_vectors = _pack_embeddings(vectors)
    nodes = stage_as_parquet(
        _build_encoded_nodes(packed_vectors.filter("vector IS NOT NULL"), search)
    )

    link_counts = _count_links(_assign_blocks(nodes, search), search)
    components = connected_components(
        link_counts.selectExpr("node AS a", "leader AS b")
    )
    clustered_nodes = stage_as_parquet(
        nodes.select("node", "copies", "first_id")
        .join(
            link_counts.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    component_ids = clustered_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    node_results = salted_join(
        clustered_nodes, component_ids, ["component"], spread_by=["node"]
    ).withColumn("n_links", F.expr("coalesce(n_links, 0) + copies - 1"))
    exact_duplicates = stage_as_parquet(
        nodes.filter("copies > 1")
        .join(node_results.filter("copies > 1"), "node")
        .select("label", "vector", "n_links", "component_id")
    )
    return (
        salted_join(
            packed_vectors,
            exact_duplicates,
            ["label", "vector"],
            "left",
            spread_by=["vec_id"],
        )
        .filter("n_links IS NOT NULL OR vector IS NULL")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .union(
            node_results.filter("copies = 1").select(
                "first_id", "n_links", "component_id"
            )
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _pack_embeddings(vectors: DataFrame) -> DataFrame:
    """Serialise each embedding to a binary ``vector`` column, which is null for rows that can never match.

    Spark groups, joins and stores binary values much faster than numeric arrays.
    """
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embeddings = vectors.select(
        vectors["vec_id"].cast("bigint").alias("vec_id"),
        vectors["label"].alias("label"),
        F.coalesce(F.array_size("embedding"), F.lit(0)).alias("dimension"),
        vectors["embedding"]
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("embedding"),
    )
    return map_batches(
        embeddings,
        _pack_embedding_batches,
        f"{embeddings.drop('embedding').schema.toDDL()}, vector binary",
    )


def _pack_embedding_batches(batches: Batches) -> Batches:
    for batch in split_by_dimension(batches):
        # Null elements become NaN, and adding zero converts -0.0 to 0.0.
        matrix = (
            batch["embedding"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(batch.num_rows, -1)
            + 0
        )
        is_valid = pc.and_(
            batch["label"].is_valid(),
            np.isfinite(matrix).all(axis=1) & matrix.any(axis=1),
        )
        yield batch.drop_columns("embedding").append_column(
            "vector", pc.if_else(is_valid, _matrix_to_binary(matrix), None)
        )


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return pack_binary(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))


def _build_encoded_nodes(packed_vectors: DataFrame, search: _SearchConfig) -> DataFrame:
    """Deduplicate vectors within each label and add ``copies``, ``code``, the correction ``factor`` and ``sketch``.

    The ``probe`` column holds the first word of the sketch as an integer.
    """
    distinct_vectors = packed_vectors.groupBy(*_LABEL, "vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    schema = f"{distinct_vectors.schema.toDDL()}, code binary, factor double, sketch binary, probe bigint"
    encoded_vectors = map_batches(
        distinct_vectors, partial(_encode_vector_batches, search=search), schema
    )
    return encoded_vectors.withColumn("node", F.monotonically_increasing_id())


def _encode_vector_batches(batches: Batches, search: _SearchConfig) -> Batches:
    for nodes in split_by_dimension(batches):
        matrix = unpack_vectors(nodes)
        codes, factors = encode(normalize_and_rotate(matrix, search.seed))
        sketches = compute_sketches(matrix, search.seed)
        yield (
            nodes.append_column("code", _matrix_to_binary(codes))
            .append_column("factor", pa.array(factors))
            .append_column("sketch", _matrix_to_binary(sketches))
            .append_column("probe", pa.array(sketches[:, 0].astype(np.int64)))
        )


def _plan_lsh_layouts(
    nodes: DataFrame,
    group_keys: list[str],
    target_cell_size: int,
    search: _SearchConfig,
) -> DataFrame:
    """Compute each group's node ``count`` and choose ``n_planes`` and ``n_tables`` for the target cell size.

    The probe bits estimate how often two nodes fall on the same side of a hyperplane. Groups where hashing would not
    save work get zero planes. The cost model assumes that hashing a node into one table costs about as much as
    comparing it with a quarter of a tile.
    """
    bit_frequencies = F.array(
        *(F.avg(F.bit_get("probe", F.lit(bit))) for bit in range(_PROBE_BITS))
    )
    collision_probability = F.expr(
        f"least(aggregate(shares, 0D, (n, p) -> n + p * p + (1 - p) * (1 - p)) / {_PROBE_BITS}, 0.999D)"
    )
    n_planes = F.expr(
        f"least(greatest(floor(ln({target_cell_size} / count) / ln(alike)), 1), {_MAX_PLANES})"
    )
    n_tables = F.ceil(
        math.log(search.step_miss_chance) / F.log1p(-F.pow(search.agreement, "planes"))
    )
    use_lsh = F.expr(
        f"tables * (pow(alike, planes) + {search.tile_rows} / 4 / count) < 1"
    )
    return stage_as_parquet(
        nodes.groupBy(*group_keys)
        .agg(F.count("*").alias("count"), bit_frequencies.alias("shares"))
        .withColumn("alike", collision_probability)
        .withColumn("planes", n_planes)
        .withColumn("tables", n_tables)
        .select(
            *group_keys,
            "count",
            F.when(use_lsh, F.col("planes")).otherwise(0).alias("n_planes"),
            F.when(use_lsh, F.col("tables")).otherwise(1).alias("n_tables"),
        )
    )


def _assign_blocks(nodes: DataFrame, search: _SearchConfig) -> DataFrame:
    """Return the nodes that may have matches, each assigned to the same ``block`` as all of its candidates."""
    layouts = _plan_lsh_layouts(nodes, _LABEL, _SKETCHES_PER_CELL, search)
    if layouts.filter("n_planes > 0").isEmpty():
        return nodes.selectExpr("*", "0L AS block")
    nodes_with_layout = salted_join(nodes, layouts, _LABEL, spread_by=["node"])
    single_block_nodes = nodes_with_layout.filter("n_planes = 0")
    lsh_nodes = nodes_with_layout.filter("n_planes > 0")
    max_distance = max_hamming_distance(search.agreement, search.step_miss_chance)
    node_neighbourhoods = neighbourhoods(
        lsh_nodes, max_distance, search.tile_rows, search.seed
    )
    block = F.pmod(
        F.xxhash64("neighbourhood"), F.ceil(2 * F.col("count") / search.tile_rows)
    ).alias("block")
    partitioned_nodes = lsh_nodes.join(node_neighbourhoods, "node").select(
        *nodes.columns, block
    )
    return stage_as_parquet(
        partitioned_nodes.union(single_block_nodes.selectExpr(*nodes.columns, "0L"))
    )


def _count_links(nodes: DataFrame, search: _SearchConfig) -> DataFrame:
    """For each tile pair, return every matched ``node`` with its ``n_links`` and local component root (``leader``)."""
    layouts = _plan_lsh_layouts(nodes, _BLOCK, search.tile_rows, search).drop("count")
    nodes_with_layout = salted_join(
        nodes.drop("first_id", "sketch", "probe"), layouts, _BLOCK, spread_by=["node"]
    )
    n_tables = layouts.agg(F.max("n_tables")).first()[0] or 1
    return union_all(
        _search_tables(nodes_with_layout, first, search)
        for first in range(0, n_tables, _TABLES_PER_PASS)
    )


@keeps_only_result
def _search_tables(nodes: DataFrame, first: int, search: _SearchConfig) -> DataFrame:
    """Search up to ``_TABLES_PER_PASS`` hash tables from index ``first``, limiting disk usage by replicated vectors."""
    table_index = F.expr(
        f"explode(sequence({first}L, least({first + _TABLES_PER_PASS}, n_tables) - 1))"
    )
    replicated_nodes = nodes.filter(F.col("n_tables") > first).withColumn(
        "hash_table", table_index
    )
    hashed_nodes = stage_as_parquet(
        map_batches(
            replicated_nodes,
            partial(_place, search=search),
            f"{replicated_nodes.schema.toDDL()}, cell bigint",
        )
    )
    n_tiles = F.ceil(F.col("count") / search.tile_rows).alias("n_tiles")
    cells = (
        hashed_nodes.groupBy(*_CELL).count().filter("count > 1").select(*_CELL, n_tiles)
    )
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        salted_join(hashed_nodes, cells, _CELL, spread_by=["node"])
        .selectExpr(
            "*",
            "pmod(xxhash64(node), n_tiles) AS tile",
            "explode(sequence(0L, n_tiles - 1)) AS other",
        )
        .selectExpr("*", "least(tile, other) AS low", "greatest(tile, other) AS high")
        .repartition(n_partitions, *_CELL, "low", "high")
        .groupBy(*_CELL, "low", "high")
        .applyInArrow(
            lambda tile_pair: _compare_tiles(tile_pair, search),
            "node bigint, n_links bigint, leader bigint",
        )
    )


def _place(batches: Batches, search: _SearchConfig) -> Batches:
    for batch in split_by_dimension(batches):
        table_indices = batch["hash_table"].to_numpy()
        for table_index in np.unique(table_indices):
            nodes = batch.filter(table_indices == table_index)
            cells = compute_lsh_cells(
                unpack_vectors(nodes),
                nodes["n_planes"].to_numpy(),
                table_index,
                search.seed,
            )
            yield nodes.append_column("cell", pa.array(cells))


def _compare_tiles(tile_pair: pa.Table, search: _SearchConfig) -> pa.Table:
    (nodes,) = tile_pair.combine_chunks().to_batches()
    matrix = unpack_vectors(nodes)
    copies = nodes["copies"].to_numpy()
    node_ids = nodes["node"].to_numpy()
    left, right = (
        np.flatnonzero(nodes["tile"].to_numpy() == nodes[side][0].as_py())
        for side in ("low", "high")
    )

    codes = unpack_binary(nodes["code"])[0].reshape(len(node_ids), -1)[left]
    factors = nodes["factor"].to_numpy()[left]
    thresholds = search.min_cosine - compute_error_bounds(
        factors, matrix.shape[1], search.min_cosine, search.miss_chance
    )
    is_candidate = (
        estimate_cosines(
            codes, factors, normalize_and_rotate(matrix, search.seed)[right]
        )
        >= thresholds[:, None]
    )
    if nodes["low"][0] == nodes["high"][0]:
        is_candidate = np.triu(is_candidate, 1)
    # Avoid double counting: a pair that collides in several hash tables is counted only in the first.
    for table_index in range(nodes["hash_table"][0].as_py()):
        cells = compute_lsh_cells(
            matrix, nodes["n_planes"].to_numpy(), table_index, search.seed
        )
        is_candidate &= cells[left, None] != cells[right]

    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    norms = np.linalg.norm(matrix, axis=1)
    cosines = matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
    adjacency = is_candidate[row_mask][:, col_mask] & (cosines >= search.min_cosine)

    n_links = np.zeros(len(node_ids), np.int64)
    n_links[left] += np.einsum("ij,j->i", adjacency, copies[right])
    n_links[right] += np.einsum("ij,i->j", adjacency, copies[left])
    roots = _find_component_roots(len(node_ids), left, right, adjacency)
    return pa.table(
        {"node": node_ids, "n_links": n_links, "leader": node_ids[roots]}
    ).filter(n_links > 0)


def _find_component_roots(
    n: int, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in the connected component of each of the ``n`` nodes.

    Each iteration merges along one cross-component edge per node.
    """
    roots = np.arange(n)
    while adjacency.any():
        row_mask = adjacency.any(axis=1)
        col_mask = adjacency.any(axis=0)
        roots = merge_components(
            roots, left[row_mask], right[adjacency.argmax(axis=1)[row_mask]]
        )
        roots = merge_components(
            roots, left[adjacency.argmax(axis=0)[col_mask]], right[col_mask]
        )
        adjacency = adjacency & (roots[left, None] != roots[right])
    return roots
