"""Tests for binary quantization and near-duplicate vector grouping, checked against an all-pairs comparison."""

import math
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pytest

from raincheck.llm import near_vectors
from raincheck.llm.binary_codes import (
    encode,
    compute_error_bounds,
    estimate_cosines,
    normalize_and_rotate,
)
from raincheck.llm.near_vectors import near_vector_groups
from raincheck.llm.neighbourhoods import max_hamming_distance, compute_sketches
from tests.llm.corpora import create_corpus, min_component_ids
from tests.support import assert_rows

VECTORS = "vec_id bigint, embedding array<double>, label int"


def test_cosine_estimates_are_unbiased_and_within_error_bounds():
    pair = np.zeros((2, 64))
    pair[0, 0], pair[1, :2] = 1, (0.8, 0.6)
    errors, bounds = [], []
    for seed in range(500):
        unit_vectors = normalize_and_rotate(pair, seed)
        codes, factors = encode(unit_vectors[:1])
        errors.append(0.8 - estimate_cosines(codes, factors, unit_vectors[1:]).item())
        bounds.append(compute_error_bounds(factors, 64, 0.8, miss_chance=0.05).item())
    assert np.mean(errors) == pytest.approx(0, abs=0.008)
    assert np.mean(np.greater(errors, bounds)) <= 0.05
    assert max(bounds) < 0.2


def test_error_bounds_exclude_unrelated_vectors():
    unit_vectors = normalize_and_rotate(
        np.random.default_rng(0).standard_normal((400, 64)), seed=1
    )
    codes, factors = encode(unit_vectors[:200])
    assert (
        estimate_cosines(codes, factors, unit_vectors[200:])
        < 0.98 - compute_error_bounds(factors, 64, 0.98, 1e-9)[:, None]
    ).all()


def brute_force_duplicate_groups(rows):
    def normalize(vector):
        is_valid = (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )
        return [x / math.hypot(*vector) for x in vector] if is_valid else []

    ids = [row[0] for row in rows]
    labelled_vectors = [(label, normalize(vector)) for _, vector, label in rows]
    edges = [
        (i, j)
        for (i, (label, a)), (j, (other_label, b)) in combinations(
            enumerate(labelled_vectors), 2
        )
        if label is not None
        and (label, len(a)) == (other_label, len(b))
        and math.sumprod(a, b) >= 0.98
    ]
    degrees = Counter(chain(*edges))
    component_ids = min_component_ids(ids, edges)
    return [
        (ids[i], degrees[i], component_id, ids[i] == component_id)
        for i, component_id in enumerate(component_ids)
    ]


def make_clustered_vectors(n: int, n_centres: int, dimension: int) -> list[list[float]]:
    rng = np.random.default_rng(n)
    centres = rng.standard_normal((n_centres, dimension))
    return (
        centres[rng.zipf(1.5, n) % n_centres]
        + 0.15 * rng.standard_normal((n, dimension))
    ).tolist()


def test_groups_clustered_vectors_and_handles_edge_cases(spark):
    rows = [
        (i, vector, i % 2)
        for i, vector in enumerate(make_clustered_vectors(200, 20, 64))
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows += [(300 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (400, [1.0, 2.0], 0),
        (400, [1.0, 2.0], 0),
        (None, [1.0, 2.0], 0),
        (399, [1e300, 2e300], 0),
    ]
    rows += [
        (401, [1.0, 2.0], None),
        (402, [1.0, 2.0], None),
        (403, [1.0, 2.0, 0.0], 0),
        (404, [-1.0, -2.0], 0),
    ]
    rows += [(405, [3.0], 0), (406, [1e-320], 0), (None, None, None)]
    assert_rows(
        near_vector_groups(create_corpus(spark, rows, VECTORS), tile_rows=32),
        brute_force_duplicate_groups(rows),
    )


def test_bucketed_search_of_large_label_counts_each_edge_once(spark, at_scale):
    vectors = (
        make_clustered_vectors(150, 40, 16)
        + np.random.default_rng(0).standard_normal((400, 16)).tolist()
    )
    rows = [(i, vector, 1) for i, vector in enumerate(vectors + vectors[:1] * 200)]
    assert_rows(
        near_vector_groups(create_corpus(spark, rows, VECTORS), tile_rows=32),
        brute_force_duplicate_groups(rows),
    )


@pytest.fixture
def searched(monkeypatch) -> list[int]:
    """Record the number of hash tables for each vector passed to the tiled comparison."""
    n_tables = []
    original_search_tables = near_vectors._search_tables

    def search_tables_spy(nodes, first_table, search):
        if first_table == 0:
            n_tables.extend(row.n_tables for row in nodes.select("n_tables").collect())
        return original_search_tables(nodes, first_table, search)

    monkeypatch.setattr(near_vectors, "_search_tables", search_tables_spy)
    return n_tables


def test_prunes_isolated_vectors_of_large_label_before_tiled_comparison(
    spark, searched
):
    vectors = (
        make_clustered_vectors(300, 60, 64)
        + np.random.default_rng(0).standard_normal((700, 64)).tolist()
    )
    rows = [
        (i, vector, 1)
        for i, vector in enumerate(np.float32(vectors + vectors[-3:]).tolist())
    ]
    rows += [
        (2000, [1.0, 0.0], 2),
        (2001, [1.0, -0.0], 2),
        (2002, [1.0, 0.125], 2),
        (2003, [1.0, None], 2),
    ]
    result = near_vector_groups(
        create_corpus(spark, rows, VECTORS.replace("double", "float")), tile_rows=32
    )
    assert_rows(result, brute_force_duplicate_groups(rows))
    assert sum(searched) < 400


def test_compares_near_identical_vectors_in_one_hash_table(spark, searched):
    vectors = 1 + 0.14 * np.random.default_rng(0).standard_normal((600, 16))
    rows = [(i, vector, 1) for i, vector in enumerate(vectors.tolist())]
    assert_rows(
        near_vector_groups(create_corpus(spark, rows, VECTORS), tile_rows=32),
        brute_force_duplicate_groups(rows),
    )
    assert searched == [1] * 600


def test_sketches_of_similar_vectors_are_within_hamming_bound():
    pair = np.array([[1, 0], [0.98, math.sqrt(1 - 0.98**2)]])
    distances = [
        np.bitwise_count(np.bitwise_xor(*compute_sketches(pair, seed))).sum()
        for seed in range(20_000)
    ]
    bound = max_hamming_distance(1 - math.acos(0.98) / math.pi, miss_chance=0.05)
    assert (
        np.mean(np.greater(distances, bound))
        <= 0.05
        < np.mean(np.greater(distances, bound - 2))
    )


def test_handles_empty_input(spark):
    assert near_vector_groups(create_corpus(spark, [], VECTORS)).isEmpty()
