"""Tests for similarity sketches and near-duplicate grouping, checked against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from raincheck.llm.arrays import lengths_to_bounds
from raincheck.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from raincheck.llm.similarity_sketch import sketch_sets
from tests.llm.corpora import (
    ascii_lower,
    create_corpus,
    random_words,
    edge_case_rows,
    random_text,
    min_component_ids,
    split_words,
)
from tests.support import assert_rows


@pytest.mark.parametrize("size", [4, 40, 2000])
def test_sketches_fill_all_bins_and_give_unbiased_low_variance_estimates(size):
    pairs = np.random.default_rng(0).integers(0, 2**64, (300, size), np.uint64)
    sets = np.concatenate([pairs[:, : size * 3 // 4], pairs[:, size // 4 :]])
    sketches = sketch_sets(
        sets.ravel(), lengths_to_bounds([sets.shape[1]] * len(sets)), 128
    )
    estimates = (sketches[:300] == sketches[300:]).mean(axis=1)
    assert sketches.max() < 2**63
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.std() < 1.15 * (0.25 / 128) ** 0.5


def brute_force_duplicate_groups(rows):
    def extract_shingles(text):
        words = split_words(ascii_lower(text))
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    ids = [row[0] for row in rows]
    shingle_sets = [extract_shingles(row[1]) for row in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 175 * len(a & b) >= 75 * (len(a) + len(b))
    ]
    return [
        (i, len(shingles), component_id, i == component_id)
        for i, shingles, component_id in zip(
            ids, shingle_sets, min_component_ids(ids, edges)
        )
    ]


def assert_matches_brute_force(spark, rows):
    groups = near_duplicate_groups(create_corpus(spark, rows))
    assert_rows(
        groups.select("doc_id", "n_shingles", "component_id", "kept"),
        brute_force_duplicate_groups(rows),
    )


def test_handles_transitive_matches_threshold_boundary_and_edge_cases(spark):
    rng = random.Random(1)
    chain = random_words(rng, 400)
    at_threshold = random_words(rng, 104)
    below_threshold = random_words(rng, 104)
    texts = [" ".join(chain[start : start + 104]) for start in range(0, 280, 14)]
    texts += [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:79],
            below_threshold,
            below_threshold[:78],
        )
    ] + ["ONE", "É b", "é b", "a b", "a\tB"]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, [*enumerate(texts), *edge_case_rows(rng)])


def test_sparse_groups_and_shared_boilerplate_match_brute_force(spark, at_scale):
    rng = random.Random(2)
    base_words = random_words(rng, 120)
    passage = random_text(rng, 60)
    texts = [f"{passage} {random_text(rng, rng.randint(6, 40))}" for _ in range(200)]
    for _ in range(200):
        changed_indices = set(rng.sample(range(5, 120, 10), rng.randint(3, 5)))
        texts.append(
            " ".join(
                f"{word}{rng.randint(0, 2)}" if i in changed_indices else word
                for i, word in enumerate(base_words)
            )
        )
    assert_matches_brute_force(spark, list(enumerate(texts + texts[:1] * 100)))


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = random_text(random.Random(3), 100)
    longer_text = f"{text} more"
    docs = create_corpus(
        spark,
        [
            (7, text),
            (3, longer_text),
            (3, longer_text),
            (3, text),
            (None, text),
            (8, None),
            (9, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "key"), [(3, "key"), (8, "key"), (9, "key")]
    )


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [])
