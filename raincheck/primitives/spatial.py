"""Exact radius searches implemented as equi-joins on a 3D grid of cubes covering the globe."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.functions.geo import arc_to_chord_km, distance_km, position
from raincheck.primitives.graph import connected_components
from raincheck.primitives.rows import first_per_group, union_all
from raincheck.primitives.skew import salted_join
from raincheck.sources.scratch import checkpoint, stage_as_parquet

SMALLEST_LINK_KM = 0.02
POINTS_PER_CUBE = 24
CROWDED_ABOVE = 200

_AXES = "xyz"
_SLACK = 1e-9
_SPLIT = 4
_FINEST_LEVEL = 20


def _cube(point: str, scale: float = 1) -> Column:
    """Return the cube containing the point, in a grid with ``scale`` cubes per unit."""
    return F.expr(
        f"struct({', '.join(f'floor({point}.{axis} * {scale}D) AS {axis}' for axis in _AXES)})"
    )


def _explode_neighbouring_cubes(
    df: DataFrame, point: str, max_offset: float, scale: float, name: str
) -> DataFrame:
    """Explode each row into one row per cube within ``max_offset`` of its point along every axis."""
    exploded = df
    for axis in _AXES:
        low, high = (
            f"floor(({point}.{axis} {sign} {max_offset}D) * {scale}D)" for sign in "-+"
        )
        exploded = exploded.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS _{axis}"
        )
    return exploded.selectExpr(
        *df.columns, f"struct(_x AS x, _y AS y, _z AS z) AS {name}"
    )


def find_nearest_within_radius(
    points: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Find the nearest site ``(site, lat, lng)`` within the radius for distinct points ``(lat, lng)``.

    Returns ``lat, lng, site, distance_km`` and ``n_within``, the number of sites in the radius. Ties are broken by
    the smallest site. Each point is compared only with its cube's candidates: initially the sites in the surrounding
    cubes, deduplicated by coordinates. A cube with many points and many candidates is subdivided until it has few
    points or few candidates left.
    """
    position_expr = position("lat", "lng", arc_to_chord_km(radius_km))
    locations = sites.groupBy("lat", "lng").agg(
        F.min("site").alias("site"), F.count("*").alias("n_sites")
    )
    locations = locations.withColumn("spot", position_expr).withColumnsRenamed(
        {"lat": "site_lat", "lng": "site_lng"}
    )
    candidates = stage_as_parquet(
        _explode_neighbouring_cubes(locations, "spot", 1 + _SLACK, 1, "cube")
    )
    points = points.withColumn("position", position_expr).withColumns(
        {"cube": _cube("position"), "n_sure": F.lit(0)}
    )

    results = []
    for level in range(1, _FINEST_LEVEL + 1):
        dense_cubes = _find_dense_cubes(candidates).join(
            _find_dense_cubes(points), "cube"
        )
        if dense_cubes.isEmpty():
            break
        dense_cubes = stage_as_parquet(dense_cubes.withColumn("crowded", F.lit(True)))
        points = stage_as_parquet(
            salted_join(points, dense_cubes, ["cube"], "left", spread_by=["position"])
        )
        results.append(
            _nearest_candidate(points.filter("crowded IS NULL"), candidates, radius_km)
        )
        points, candidates = _split_cubes(
            points.filter("crowded").drop("crowded"), candidates, _SPLIT**level
        )
    return union_all([*results, _nearest_candidate(points, candidates, radius_km)])


def _find_dense_cubes(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("cube").count().filter(F.col("count") > CROWDED_ABOVE).select("cube")
    )


def _nearest_candidate(
    points: DataFrame, candidates: DataFrame, radius_km: float
) -> DataFrame:
    return (
        salted_join(points, candidates, ["cube"], spread_by=["position"])
        .withColumn("distance_km", distance_km("lat", "lng", "site_lat", "site_lng"))
        .filter(F.col("distance_km") <= radius_km)
        .groupBy("lat", "lng", "n_sure")
        .agg(
            F.min(F.struct("distance_km", "site")).alias("nearest"),
            F.sum("n_sites").alias("n_compared"),
        )
        .selectExpr(
            "lat",
            "lng",
            "nearest.site",
            "nearest.distance_km",
            "n_sure + n_compared AS n_within",
        )
    )


def _split_cubes(
    points: DataFrame, candidates: DataFrame, scale: int
) -> tuple[DataFrame, DataFrame]:
    """Reassign points and candidates to a finer grid, where the radius is 1 unit and a cube's side is 1 / ``scale``.

    A site out of range of an entire cube is pruned from it. A site in range of the entire cube is added to its points'
    ``n_sure``, and remains a candidate (with a zero count) only if it could be the nearest to some point in the cube.
    """
    points = points.withColumnRenamed("cube", "parent").withColumn(
        "cube", _cube("position", scale)
    )
    subcubes = points.select("parent", "cube").distinct()
    half_diagonal = math.sqrt(3) / 2 / scale + _SLACK
    squared_distance = " + ".join(
        f"pow(spot.{axis} - (cube.{axis} + 0.5D) / {scale}D, 2)" for axis in _AXES
    )
    in_range = stage_as_parquet(
        salted_join(
            candidates.withColumnRenamed("cube", "parent"),
            subcubes,
            ["parent"],
            spread_by=["site"],
        )
        .withColumn("to_centre", F.expr(f"sqrt({squared_distance})"))
        .filter(F.col("to_centre") <= 1 + half_diagonal)
        .withColumn("sure", F.col("to_centre") < 1 - half_diagonal)
    )
    stats = in_range.groupBy("cube").agg(
        F.min("to_centre").alias("least"), F.expr("sum(if(sure, n_sites, 0)) AS n")
    )
    remaining = (
        salted_join(in_range, stats, ["cube"], spread_by=["site"])
        .filter(
            ~F.col("sure") | (F.col("to_centre") <= F.col("least") + 2 * half_diagonal)
        )
        .withColumn("n_sites", F.expr("if(sure, 0, n_sites)"))
    )
    counted = salted_join(points, stats, ["cube"], spread_by=["position"]).withColumn(
        "n_sure", F.expr("n_sure + n")
    )
    return counted.drop("parent", "least", "n"), stage_as_parquet(
        remaining.select(candidates.columns)
    )


def cluster_points(points: DataFrame, link_km: float) -> DataFrame:
    """Add a ``cluster`` id by exact single-linkage clustering of ``lat`` and ``lng``, with links up to ``link_km``.

    Each grid cell's diagonal equals the link distance, so points in the same cell are connected without comparison.
    Only neighbouring cells need to be checked for a pair of points within the link distance.
    """
    if link_km < SMALLEST_LINK_KM:
        raise ValueError(
            f"steps below {SMALLEST_LINK_KM} km need more cells than a bigint can number"
        )
    cell_id_sql = " + ".join(
        f"shiftleft(floor(position.{axis}) + {2**20}, {21 * i})"
        for i, axis in enumerate(_AXES)
    )
    indexed = points.withColumn(
        "position", position("lat", "lng", arc_to_chord_km(link_km) / math.sqrt(3))
    )
    indexed = checkpoint(indexed.withColumn("cell", F.expr(cell_id_sql)))
    components = connected_components(
        _find_linked_cells(indexed.select("cell", "position").distinct())
    )
    labelled = salted_join(
        indexed,
        components.withColumnRenamed("node", "cell"),
        ["cell"],
        "left",
        spread_by=points.columns,
    )
    return labelled.select(
        *points.columns, F.coalesce("component", "cell").alias("cluster")
    )


def _find_linked_cells(points: DataFrame) -> DataFrame:
    """Return the cell pairs ``(a, b)`` with two points within the link distance, which is sqrt(3) in cell units.

    A sample of points from each cube is compared. If none link and a cube has more points, both cubes are subdivided
    and the subcubes still in range are compared in the same way. This avoids a cross join of points in dense cells.
    """
    links, unresolved = [], None
    for level in range(_FINEST_LEVEL + 1):
        scale = _SPLIT**level
        points = points.withColumn("cube", _cube("position", scale)).withColumn(
            "parent", _cube("cube", 1 / _SPLIT)
        )
        if unresolved is not None:
            parents = unresolved.selectExpr(
                "explode(array(a_parent, b_parent)) AS parent"
            )
            points = stage_as_parquet(
                salted_join(
                    points, parents, ["parent"], "left_semi", spread_by=["position"]
                )
            )
        compared = stage_as_parquet(
            _compare_cube_pairs(_build_cube_pairs(points, unresolved), scale)
        )
        linked = compared.filter("linked").select("a", "b").distinct()
        links.append(linked)
        unresolved = compared.filter("NOT linked").join(linked, ["a", "b"], "left_anti")
        unresolved = unresolved.selectExpr("a_cube AS a_parent", "b_cube AS b_parent")
        if unresolved.isEmpty():
            return union_all(links)
    raise ArithmeticError(
        "crowds of points are a step apart to within rounding; change the step very slightly"
    )


def _build_cube_pairs(points: DataFrame, unresolved: DataFrame | None) -> DataFrame:
    """Pair neighbouring cells on the first pass, then subcubes of unresolved pairs, each with sampled points."""
    sampled = first_per_group(
        points, ["cell", "parent", "cube"], [F.xxhash64("position")], POINTS_PER_CUBE
    )
    cubes = sampled.groupBy("cell", "parent", "cube").agg(
        F.collect_list("position").alias("points")
    )
    a, b = (
        cubes.toDF(side, f"{side}_parent", f"{side}_cube", f"{side}_points")
        for side in "ab"
    )
    if unresolved is None:
        return (
            _explode_neighbouring_cubes(a, "a_cube", 2, 1 / _SPLIT, "b_parent")
            .join(b, "b_parent")
            .filter("a < b")
        )
    return unresolved.join(a, "a_parent").join(b, "b_parent")


def _compare_cube_pairs(pairs: DataFrame, scale: int) -> DataFrame:
    """Keep the cube pairs that are ``linked`` or could still be linked by points outside the sample."""
    squared_gap = " + ".join(
        f"pow(greatest(abs(a_cube.{axis} - b_cube.{axis}) - 1, 0) / {scale}, 2)"
        for axis in _AXES
    )
    squared_distance = " + ".join(f"pow(p.{axis} - q.{axis}, 2)" for axis in _AXES)
    return (
        pairs.filter(f"{squared_gap} <= 3")
        .withColumn(
            "linked",
            F.expr(
                f"exists(a_points, p -> exists(b_points, q -> {squared_distance} <= 3))"
            ),
        )
        .filter(
            f"greatest(size(a_points), size(b_points)) = {POINTS_PER_CUBE} OR linked"
        )
        .select("a", "b", "a_cube", "b_cube", "linked")
    )
