"""Regression of activity on rain with two-way (place and day) fixed effects.

Demeaning by place removes the place effects. The day effects are then solved by conjugate gradients, where each
iteration is one aggregation over the places and collects only per-day sums to the driver. Finally, the activity
residuals are regressed on the rain residuals (the Frisch-Waugh-Lovell theorem).
"""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.operators.readings import RAIN
from raincheck.operators.weather import select_daily_weather
from raincheck.sources.scratch import checkpoint

_SERIES_COLUMNS = ("rain", "activity")

# Thresholds for solver convergence and for treating residuals as zero, both relative to a series' sum of squares.
_CONVERGENCE_TOLERANCE = 1e-20
_ZERO_TOLERANCE = 1e-12


def fit_rain_elasticity(weather: DataFrame) -> DataFrame:
    """Regress log(count) on log(1 + rain) and return one row with the slope ``beta``, sample sizes and ``rmse``."""
    panel = select_daily_weather(weather, RAIN).filter("value >= 0 AND count > 0")
    panel = panel.selectExpr(
        "location_id",
        "unix_date(day) AS day",
        "log1p(value) AS rain",
        "ln(count) AS activity",
    )
    beta, squared_error = _solve_least_squares(
        checkpoint(_demean_by_place(_drop_singleton_days(panel)))
    )
    return panel.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("location_id").alias("n_places"),
        F.count_distinct("day").alias("n_days"),
        F.lit(beta).cast("double").alias("beta"),
        F.sqrt(F.try_divide(F.lit(squared_error), F.count("*"))).alias("rmse"),
    )


def _drop_singleton_days(panel: DataFrame) -> DataFrame:
    """Drop days with a single row. Their day effect fits them exactly, so they cannot affect the estimate."""
    # Safe to broadcast: there is at most one row per calendar day.
    return panel.join(
        F.broadcast(panel.groupBy("day").count().filter("count > 1")),
        "day",
        "left_semi",
    )


def _solve_least_squares(places: DataFrame) -> tuple[float | None, float]:
    """Return the rain coefficient (``None`` if it is not identifiable) and the sum of squared residuals."""
    totals = (
        places.selectExpr("inline(days)")
        .groupBy("day")
        .agg(
            F.count("*"),
            *(F.sum(name) for name in _SERIES_COLUMNS),
            *(F.sum(F.col(name) ** 2) for name in _SERIES_COLUMNS),
        )
    )
    totals = np.array(sorted(totals.collect())).reshape(-1, 6)
    days = totals[:, 0].astype(int)
    n_rows = totals[:, 1:2]
    sums = totals[:, 2:4]
    sum_squares = totals[:, 4:].sum(axis=0)
    effects = _solve_day_effects(places, days, n_rows, sums, sum_squares)

    residuals = _compute_residuals(places, days, effects)
    rain_rss, cross_product = residuals.selectExpr(
        "sum(rain * rain)", "sum(rain * activity)"
    ).first()
    is_identifiable = (
        rain_rss is not None and rain_rss > _ZERO_TOLERANCE * sum_squares[0]
    )
    beta = cross_product / rain_rss if is_identifiable else None
    (squared_error,) = residuals.agg(
        F.sum((F.col("activity") - (beta or 0.0) * F.col("rain")) ** 2)
    ).first()
    return beta, squared_error or 0.0


def _demean_by_place(panel: DataFrame) -> DataFrame:
    """Return a demeaned ``days`` array per place, bounded by the date range. A constant series becomes exactly zero."""
    means = (
        F.expr(
            f"if(min({name}) = max({name}), min({name}), avg({name})) AS mean_{name}"
        )
        for name in _SERIES_COLUMNS
    )
    places = panel.groupBy("location_id").agg(
        F.collect_list(F.struct("day", *_SERIES_COLUMNS)).alias("days"), *means
    )
    demeaned_sql = ", ".join(
        f"d.{name} - mean_{name} AS {name}" for name in _SERIES_COLUMNS
    )
    return places.selectExpr(
        f"transform(days, d -> struct(d.day AS day, {demeaned_sql})) AS days"
    )


def _make_day_effect_lookup(
    days: np.ndarray, effects: np.ndarray
) -> Callable[[Column], Column]:
    """Return a function that maps a day column to its fixed effect by indexing a constant array."""
    first_day = int(days[0]) if len(days) else 0
    effects_by_offset = np.zeros(np.ptp(days) + 1 if len(days) else 1)
    effects_by_offset[days - first_day] = effects
    lookup_array = F.from_json(
        F.lit(json.dumps(effects_by_offset.tolist())), "array<double>"
    )
    return lambda day: lookup_array[day - first_day]


def _with_fitted_values(
    places: DataFrame, days: np.ndarray, effects: np.ndarray
) -> DataFrame:
    """Explode to one row per place and day, adding each series' fitted value: its day effect demeaned by place."""
    lookups = {
        name: _make_day_effect_lookup(days, effects[:, i])
        for i, name in enumerate(_SERIES_COLUMNS)
    }

    def mean_day_effect(name: str) -> Column:
        return F.aggregate(
            "days", F.lit(0.0), lambda acc, row: acc + lookups[name](row["day"])
        ) / F.size("days")

    means = places.select(
        "days",
        *(mean_day_effect(name).alias(f"mean_{name}") for name in _SERIES_COLUMNS),
    )
    exploded = means.selectExpr("*", "posexplode(days) AS (pos, row)")
    fitted_cols = (
        (lookups[name](F.col("row.day")) - F.col(f"mean_{name}")).alias(
            f"explained_{name}"
        )
        for name in _SERIES_COLUMNS
    )
    return exploded.select("pos", "row.*", *fitted_cols)


def _compute_residuals(
    places: DataFrame, days: np.ndarray, effects: np.ndarray
) -> DataFrame:
    return _with_fitted_values(places, days, effects).selectExpr(
        "pos", *(f"{name} - explained_{name} AS {name}" for name in _SERIES_COLUMNS)
    )


def _solve_day_effects(
    places: DataFrame,
    days: np.ndarray,
    n_rows: np.ndarray,
    sums: np.ndarray,
    sum_squares: np.ndarray,
) -> np.ndarray:
    """Solve both series' day-effect normal equations by conjugate gradients, preconditioned by daily row counts."""
    effects = np.zeros_like(sums)
    residual = sums.copy()
    direction = residual / n_rows
    error = (residual * direction).sum(axis=0)
    for _ in range(4 * len(days) + 1):
        unconverged = error > _CONVERGENCE_TOLERANCE * sum_squares
        if not unconverged.any():
            return effects
        per_day = (
            _with_fitted_values(places, days, direction)
            .groupBy("day")
            .sum(*(f"explained_{name}" for name in _SERIES_COLUMNS))
        )
        matvec = np.array(sorted(per_day.collect()))[:, 1:]
        step = np.divide(
            error, (direction * matvec).sum(axis=0), out=np.zeros(2), where=unconverged
        )
        effects += step * direction
        residual -= step * matvec
        error, prev_error = (residual**2 / n_rows).sum(axis=0), error
        direction = (
            residual / n_rows
            + np.divide(error, prev_error, out=np.zeros(2), where=unconverged)
            * direction
        )
    raise ArithmeticError("the day effects did not converge")
