"""Test distributed primitives against naive or brute-force implementations on skewed data."""

import math
import statistics
from itertools import combinations, groupby, product
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from raincheck.functions.numbers import median_of_sorted
from raincheck.primitives import graph, ordering, spatial
from raincheck.primitives.edits import match_within_one_edit
from raincheck.primitives.pruning import prune_by_key
from raincheck.primitives.skew import (
    build_hot_key_predicate,
    apply_per_key,
    salted_join,
)
from tests.builders import create_df
from tests.support import assert_rows, get_executed_plan, collect_sorted_rows, settings

pytestmark = pytest.mark.usefixtures("at_scale")


def group_by_label(labelled) -> set[frozenset]:
    """Group ``(member, label)`` rows into one set of members per label."""
    by_label = {}
    for member, label in labelled:
        by_label.setdefault(label, set()).add(member)
    return set(map(frozenset, by_label.values()))


def brute_force_components(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def haversine_km(p, q) -> float:
    (lat, lng), (other_lat, other_lng) = (map(math.radians, point) for point in (p, q))
    sin_half_dlat = math.sin((other_lat - lat) / 2)
    sin_half_dlng = math.sin((other_lng - lng) / 2)
    h = sin_half_dlat**2 + math.cos(lat) * math.cos(other_lat) * sin_half_dlng**2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (left != right))
            )
    return row[-1]


@pytest.fixture
def timeline(spark):
    """A skewed DataFrame with one hot key, frequent nulls and long runs of repeated values."""
    rng = Random(1)
    rows = [
        (rng.choice([5] * 30 + list(range(10))), i, rng.choice([None, None, 1, 2]))
        for i in range(200)
    ]
    rows += [(5, i, None) for i in range(200, 500)] + [(5, 500, 2)]
    return create_df(spark, "key int, i bigint, value int", rows).repartition(3)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, timeline, how):
    lookup = create_df(
        spark, "value bigint, label string", [(1, "a"), (1, "b"), (None, "c"), (3, "d")]
    )
    assert_rows(
        salted_join(timeline, lookup, ["value"], how, spread_by=["i"]),
        timeline.join(lookup, "value", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(300_000).selectExpr("id", "if(id < 200000, -1, id) AS key")
    with settings(spark, {"spark.raincheck.hotKeyRows": "50000"}):
        joined = salted_join(df, df.groupBy("key").count(), ["key"], spread_by=["id"])
        assert build_hot_key_predicate(df, ["id"]) is None
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            joined.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 120_000


@pytest.mark.parametrize(("lookup_rows", "broadcast"), [(10, True), (10_000, False)])
def test_lookup_is_broadcast_only_within_threshold(spark, lookup_rows, broadcast):
    df = spark.range(10_000).selectExpr("id AS i", "id % 2 AS id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        plan = get_executed_plan(
            salted_join(df, spark.range(lookup_rows), ["id"], spread_by=["i"])
        )
    assert ("Broadcast" in plan, "_salt" in plan) == (broadcast, not broadcast)


def test_apply_per_key_colocates_only_unskewed_keys(spark):
    def make_partition_tagger(strategy: str):
        return lambda df: df.select(
            "key", F.lit(strategy).alias("form"), F.spark_partition_id().alias("task")
        )

    df = spark.range(0, 120, 1, 4).selectExpr("if(id % 3 = 0, -1, id % 60) AS key")
    tagged_df = apply_per_key(
        df, ["key"], make_partition_tagger("gathered"), make_partition_tagger("spread")
    )
    expected = [(-1, "spread", 40, 5)] + [
        (key, "gathered", 2, 1) for key in range(60) if key % 3
    ]
    assert_rows(
        tagged_df.groupBy("key", "form").agg(F.count("*"), F.count_distinct("task")),
        expected,
    )


def test_pruning_keeps_all_matches_with_few_false_positives(spark):
    history = spark.range(200_000).selectExpr("id", "nullif(string(id), '0') AS key")
    retained_ids = {
        row[0]
        for row in collect_sorted_rows(
            prune_by_key(history, history.filter("id % 10 = 0"), ["key"])
        )
    }
    assert retained_ids >= set(range(0, 200_000, 10)) and len(retained_ids) < 20_100


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_pruning_is_exact_and_respects_broadcast_threshold(spark, threshold):
    matching_rows = [(1, "a"), (1, "a"), (None, "a"), (2, None)]
    history = create_df(
        spark, "n int, text string", [*matching_rows, (1, "b"), (1, None), (None, None)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        pruned_df = prune_by_key(
            history, history.filter("text = 'a' OR n = 2"), ["n", "text"]
        )
        assert_rows(pruned_df, matching_rows)
        assert ("Broadcast" in get_executed_plan(pruned_df)) == (threshold != "-1")


def test_rank_matches_global_window_rank(timeline):
    order = [F.desc("key"), F.asc_nulls_last("value")]
    assert_rows(
        ordering.with_rank(timeline, order, "r"),
        timeline.withColumn("r", F.rank().over(Window.orderBy(*order))),
    )


def test_forward_fill_crosses_partitions_but_not_keys(timeline):
    expected = timeline.withColumn(
        "value", F.last("value", True).over(Window.partitionBy("key").orderBy("i"))
    )
    assert_rows(ordering.fill_forward(timeline, "key", ["i"], "value"), expected)


def test_run_numbers_continue_across_partitions(timeline):
    expected = [
        (*row, run_number)
        for _, key_rows in groupby(collect_sorted_rows(timeline), lambda row: row[0])
        for run_number, (_, run) in enumerate(groupby(key_rows, lambda row: row[2]), 1)
        for row in run
    ]
    assert_rows(
        ordering.with_run_number(timeline, "key", ["i"], "value", "run"), expected
    )


def test_running_max_matches_global_window_across_id_buckets(spark):
    rng = Random(2)
    ids = sorted(
        {
            rng.randrange(-(2**bits), 2**bits)
            for bits in (5, 22, 24, 43, 63)
            for _ in range(40)
        }
    )
    df = create_df(
        spark,
        "id bigint, value int",
        [(row_id, i + rng.randint(-60, 60)) for i, row_id in enumerate(ids)],
    )
    expected = df.withColumn("top", F.max("value").over(Window.orderBy("id")))
    assert_rows(ordering.with_running_max(df, "id", "value", "top"), expected)


def test_medians_are_exact_for_skewed_and_unskewed_groups(spark):
    rng = Random(3)
    groups = {
        size: [rng.choice([0.0, rng.random()]) for _ in range(size)]
        for size in (1, 2, 3, 4, 50, 51, 600)
    }
    groups[0] = [1.0] * 40 + [2.0] * 40
    df = create_df(
        spark,
        "key int, value double",
        [(key, value) for key, values in groups.items() for value in values],
    )
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_rows(
        ordering.compute_exact_medians(df, ["key"], "value", "median"), expected
    )
    arrays_df = df.groupBy("key").agg(
        F.sort_array(F.collect_list("value")).alias("sorted")
    )
    assert_rows(arrays_df.select("key", median_of_sorted("sorted")), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(4)
    edges = (
        [(i, i + 1) for i in range(600)]
        + [(-1, -i) for i in range(2, 400)]
        + [(2**62, 2**62)]
    )
    edges += [
        (rng.randrange(1000, 1500), rng.randrange(1000, 1500)) for _ in range(260)
    ]
    labels = collect_sorted_rows(
        graph.connected_components(create_df(spark, "a bigint, b bigint", edges))
    )
    nodes = {node for edge in edges for node in edge}
    assert len(labels) == len(nodes) and group_by_label(
        labels
    ) == brute_force_components(nodes, edges)


@pytest.mark.parametrize("length", [1, 8, 37])
def test_trace_roots_excludes_cycles(spark, length):
    chain = [(i + 1, i) for i in range(length)]
    star = [(i, 1) for i in range(100, 140)]
    cycle_with_tail = [(200, 201), (201, 202), (202, 200), (203, 200), (204, 203)]
    roots = graph.trace_roots(
        create_df(spark, "node int, parent int", chain + star + cycle_with_tail)
    )
    assert_rows(
        roots,
        [(node, 0, node) for node, _ in chain] + [(node, 0, 2) for node, _ in star],
    )


def random_points_near(rng, centres, n, spread) -> list[tuple]:
    return [
        (
            min(90.0, lat + rng.uniform(-spread, spread)),
            (lng + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )
        for lat, lng in centres
        for _ in range(n)
    ]


def assert_nearest_sites(spark, points: list[tuple], sites: list[tuple]) -> None:
    expected = []
    for point in points:
        if matches := sorted(
            (km, i)
            for i, site in enumerate(sites)
            if (km := haversine_km(point, site)) <= 50
        ):
            expected.append((*point, matches[0][1], matches[0][0], len(matches)))
    sites_df = create_df(
        spark,
        "site int, lat double, lng double",
        [(i, *site) for i, site in enumerate(sites)],
    )
    assert_rows(
        spatial.find_nearest_within_radius(
            create_df(spark, "lat double, lng double", points), sites_df, 50
        ),
        expected,
    )


def test_nearest_sites_across_the_date_line_and_the_pole(spark):
    rng = Random(5)
    centres = [(0, 180), (89.8, 0), (89.8, 180), (-45, 30)]
    sites = random_points_near(rng, centres, 6, 0.6)
    sites.append(sites[0])
    assert_nearest_sites(
        spark, list({*random_points_near(rng, centres, 60, 0.9), sites[0]}), sites
    )


def test_nearest_site_search_avoids_all_pairs_comparison_in_dense_cells(
    spark, monkeypatch
):
    original_nearest_candidate = spatial._nearest_candidate
    pair_counts = []

    def count_and_compare(points, candidates, radius_km):
        pair_counts.append(points.join(candidates, "cube").count())
        return original_nearest_candidate(points, candidates, radius_km)

    monkeypatch.setattr(spatial, "_nearest_candidate", count_and_compare)
    monkeypatch.setattr(spatial, "CROWDED_ABOVE", 20)
    rng = Random(9)
    sites = random_points_near(rng, [(40, 180)], 300, 0.02) + random_points_near(
        rng, [(40, 180)], 60, 0.7
    )
    sites += sites[:5]
    points = (
        random_points_near(rng, [(40, 180)], 600, 0.02)
        + random_points_near(rng, [(40, 180)], 60, 1.2)
        + sites[:3]
    )
    assert_nearest_sites(spark, points, sites)
    assert sum(pair_counts) < len(points) * len(sites) / 3


def test_clustering_merges_dense_groups_linked_by_one_pair(spark):
    rng = Random(6)
    points = random_points_near(
        rng, [(0, 180), (89.9, 0), (89.9, 170), (50, 8)], 40, 0.45
    )
    # Three dense groups about 10.5 km apart. One outlier links the first two within the 10 km radius.
    points += random_points_near(
        rng, [(20, 20), (20.0945, 20), (20.189, 20)], 150, 0.001
    ) + [(20.0036, 20.0)]
    points += [(20.0935, 20.0), (-30.0, 5.0), (-30.0, 5.0)]
    edges = [
        (a, b)
        for a, b in combinations(range(len(points)), 2)
        if haversine_km(points[a], points[b]) <= 10
    ]
    df = create_df(
        spark,
        "i int, lat double, lng double",
        [(i, *point) for i, point in enumerate(points)],
    )
    clusters = group_by_label(
        collect_sorted_rows(spatial.cluster_points(df, 10).select("i", "cluster"))
    )
    assert clusters == brute_force_components(range(len(points)), edges)
    assert {302, 150} <= set(map(len, clusters))


def test_clustering_raises_when_dense_cells_are_unresolved_at_finest_level(
    spark, monkeypatch
):
    monkeypatch.setattr(spatial, "_FINEST_LEVEL", 0)
    points = random_points_near(Random(3), [(20, 20), (20.0945, 20)], 150, 0.001)
    with pytest.raises(ArithmeticError, match="crowds"):
        spatial.cluster_points(create_df(spark, "lat double, lng double", points), 10)


def test_match_within_one_edit_agrees_with_brute_force(spark):
    rng = Random(7)
    words = [
        "".join(letters) for n in range(1, 6) for letters in product("ab🌧", repeat=n)
    ]
    texts = rng.sample(words, 150)
    candidates = [(word, i) for i, word in enumerate(rng.choices(words, k=120))]
    expected = []
    for text in texts:
        distances = [(edit_distance(text, word), label) for word, label in candidates]
        if matches := sorted(match for match in distances if match[0] <= 1):
            expected.append((text, *matches[0], len(matches)))
    matched_df = match_within_one_edit(
        create_df(spark, "text string", zip(texts)),
        create_df(spark, "text string, label int", candidates),
    )
    assert_rows(matched_df, expected)


def test_match_within_one_edit_detects_edit_at_end_of_long_text(spark):
    long_text = "".join(Random(8).choices("abc ", k=30_000))
    texts = create_df(spark, "text string", [(long_text + "x",), (long_text + "xy",)])
    matched_df = match_within_one_edit(
        texts, create_df(spark, "text string, label int", [(long_text, 1)])
    )
    assert_rows(matched_df.select(F.length("text"), "distance"), [(30_001, 1)])
