"""Tests that sketch and bootstrap estimates stay within their error bounds."""

import numpy as np
import pytest

from raincheck.analysis import effects, sketches
from raincheck.queries import (
    activity,
    activity_sql,
    common_sql,
    effects_sql,
    events,
    weather,
)
from raincheck.queries.effects import rain_effect_bootstrap
from tests.builders import create_df
from tests.support import assert_matches_sql, assert_rows, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_small_distinct_counts_are_exact(spark, folder):
    assert_matches_sql(
        activity.approx_active_users(spark, folder),
        folder,
        activity_sql.EXACT_ACTIVE_USERS,
    )
    assert_matches_sql(
        activity.approx_rolling_active_users(spark, folder),
        folder,
        activity_sql.EXACT_ROLLING_ACTIVE_USERS,
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(200_000).selectExpr(
        "'AA' AS country",
        "DATE '2020-01-06' + int(id div 50000) AS day",
        "string(id) AS userid",
        "string(id div 4) AS repoid",
    )
    ((*_, n_users, n_repos),) = collect_sorted_rows(
        sketches.estimate_weekly_distinct_counts(df)
    )
    assert (n_users, n_repos) == pytest.approx((200_000, 50_000), rel=0.05)
    assert collect_sorted_rows(
        sketches.estimate_weekly_distinct_counts(df.union(df).repartition(3))
    )[0][-2:] == (n_users, n_repos)

    rolling_df = sketches.estimate_rolling_users(
        sketches.build_daily_sketches(df.selectExpr("*", "1 AS count")), windows=[2]
    )
    assert [row[-1] for row in collect_sorted_rows(rolling_df)] == pytest.approx(
        [50_000, 100_000, 100_000, 100_000], rel=0.05
    )


def assert_heavy_hitters(rows, exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    estimates = {userid: estimate for userid, estimate, _ in rows}
    assert {row[2] for row in rows} == {total}
    assert {
        userid for userid, n in exact_counts.items() if n > 0.005 * total
    } <= estimates.keys()
    assert all(
        exact_counts[userid] >= 0.004 * total
        and abs(n - exact_counts[userid]) <= 0.001 * total
        for userid, n in estimates.items()
    )


def test_heavy_hitters_are_within_error_bounds(spark, folder):
    exact_counts = run_sql(
        folder, "SELECT userid, count(*) FROM gh_events WHERE userid != '' GROUP BY ALL"
    )
    assert_heavy_hitters(
        collect_sorted_rows(events.approx_heavy_accounts(spark, folder)),
        dict(collect_sorted_rows(exact_counts)),
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    userid_expr = """CASE WHEN id < 2010 THEN 'early' WHEN id % 199 = 0 THEN 'steady'
                     WHEN id % 251 = 0 THEN 'light' ELSE string(id) END"""
    df = spark.range(0, 400_000, 1, 7).selectExpr(f"{userid_expr} AS userid")
    assert_heavy_hitters(
        collect_sorted_rows(sketches.find_heavy_hitters(df)),
        dict(collect_sorted_rows(df.groupBy("userid").count())),
    )


def test_quantiles_are_observed_values_within_rank_error(spark, folder):
    sql = f"SELECT location_id[6:7], datatype, list(value) FROM ({common_sql.READINGS}) WHERE usable GROUP BY ALL"
    groups = {
        (code, datatype): np.array(values)
        for code, datatype, values in collect_sorted_rows(run_sql(folder, sql))
    }
    result = collect_sorted_rows(weather.approx_reading_quantiles(spark, folder))
    assert [row[:5] for row in result] == [
        (*key, len(values), values.min(), values.max())
        for key, values in groups.items()
    ]
    for row in result:
        values = groups[row[:2]]
        for q, estimate in zip((0.5, 0.9, 0.99), row[5:]):
            assert estimate in values
            assert (values < estimate).sum() <= (q + 0.005) * len(values) + 1
            assert (values <= estimate).sum() >= (q - 0.005) * len(values) - 1


def test_bootstrap_interval_is_close_to_normal_approximation(spark, sample):
    uplifts = (
        run_sql(sample, effects_sql.WET_DRY_ACTIVITY)["uplift"].drop_null().to_numpy()
    )
    n_places, mean, low, high = rain_effect_bootstrap(spark, sample).first()
    std_error = uplifts.std(ddof=1) / np.sqrt(len(uplifts))
    assert n_places == len(uplifts) >= 30 and mean == pytest.approx(uplifts.mean())
    assert (low, high) == pytest.approx(
        (mean - 1.96 * std_error, mean + 1.96 * std_error), abs=std_error / 2
    )


def test_bootstrap_is_deterministic_and_within_uplift_range(spark, at_scale):
    uplifts_df = create_df(
        spark,
        "location_id string, uplift double",
        [(f"P{i}", i * i / 10) for i in range(9)] + [("Q", None)],
    )
    interval = collect_sorted_rows(effects.bootstrap_mean_uplift(uplifts_df))
    assert_rows(effects.bootstrap_mean_uplift(uplifts_df.repartition(3)), interval)
    assert 0 <= interval[0][2] < interval[0][3] <= 6.4
    constant_uplift_df = uplifts_df.selectExpr("location_id", "0.1D AS uplift")
    assert collect_sorted_rows(effects.bootstrap_mean_uplift(constant_uplift_df))[0][
        2:
    ] == (0.1, 0.1)
