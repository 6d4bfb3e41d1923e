"""Poisson regression of daily activity with place fixed effects.

For given coefficients, a place's optimal intercept makes its expected total equal its observed total. Profiling out
the intercepts leaves three parameters, so each Newton step is one aggregation that returns a few sums.
"""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.functions.numbers import is_wet
from raincheck.models.samples import get_complete_days
from raincheck.sources.scratch import checkpoint

TERMS = ("wet", "temperature", "weekend")

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-7
_COLLINEARITY_TOLERANCE = 1e-11


class CountModel(NamedTuple):
    """Fitted ``rate_ratios`` per term, and ``coefficients`` for the terms and the per-place intercepts."""

    rate_ratios: DataFrame
    coefficients: DataFrame


class _LikelihoodStats(NamedTuple):
    likelihood: float
    gradient: np.ndarray
    information: np.ndarray


def fit_count_model(weather: DataFrame) -> CountModel:
    """Fit by maximum likelihood. With positive counts the maximum is unique unless the terms are collinear."""
    samples = checkpoint(_build_centered_samples(weather))
    initial_stats = _evaluate_likelihood(samples, np.zeros(len(TERMS)))
    solution = (
        _maximize_likelihood(samples, initial_stats)
        if _is_invertible(initial_stats.information)
        else None
    )
    betas = (
        ["double(NULL)"] * len(TERMS)
        if solution is None
        else _to_sql_literals(solution)
    )

    stack_args = ", ".join(f"'{term}', {beta}" for term, beta in zip(TERMS, betas))
    sample_count = samples.selectExpr("count(*) AS n_samples")
    term_coefs = sample_count.selectExpr(
        f"stack({len(TERMS)}, {stack_args}) AS (term, coefficient)", "n_samples"
    )
    centering_offset = _linear_predictor_sql(
        betas, [f"min(origin.{term})" for term in TERMS]
    )
    intercept_sql = f"ln(sum(count) / sum(exp({_linear_predictor_sql(betas, TERMS)}))) - {centering_offset} AS coefficient"
    place_intercepts = samples.groupBy("location_id").agg(
        F.lit("place").alias("term"), F.expr(intercept_sql)
    )
    return CountModel(
        term_coefs.selectExpr("term", "exp(coefficient) AS rate_ratio", "n_samples"),
        term_coefs.drop("n_samples").unionByName(
            place_intercepts, allowMissingColumns=True
        ),
    )


def _build_centered_samples(weather: DataFrame) -> DataFrame:
    """Centre the terms on each place's highest-count day, stored as ``origin``.

    Centring leaves the coefficients unchanged, keeps the exponentials in range, and makes a term that is constant
    within places exactly zero.
    """
    days = get_complete_days(weather).filter("count > 0")
    days = days.withColumns(
        {"wet": is_wet("rain").cast("double"), "temperature": F.col("temp") / 10}
    )
    origin_sql = f"max(struct(count, {', '.join(TERMS)})) OVER (PARTITION BY location_id) AS origin"
    centered_exprs = (f"{term} - origin.{term} AS {term}" for term in TERMS)
    return days.selectExpr("*", origin_sql).selectExpr(
        "location_id", "count", "origin", *centered_exprs
    )


def _to_sql_literals(betas: np.ndarray) -> list[str]:
    return [f"double('{beta}')" for beta in betas]


def _linear_predictor_sql(betas: Sequence[str], columns: Sequence[str]) -> str:
    return (
        "("
        + " + ".join(f"{beta} * {column}" for beta, column in zip(betas, columns))
        + ")"
    )


def _evaluate_likelihood(samples: DataFrame, betas: np.ndarray) -> _LikelihoodStats:
    """Compute the log-likelihood (up to a constant), its gradient and the information matrix."""
    term_pairs = list(product(TERMS, repeat=2))
    agg_exprs = [
        "sum(count) AS total",
        "sum(count * score) AS fit",
        "sum(weight) AS mass",
        *(f"sum(count * {term}) AS seen_{term}" for term in TERMS),
        *(f"sum(weight * {term}) / sum(weight) AS mean_{term}" for term in TERMS),
        *(
            f"sum(weight * {a} * {b}) / sum(weight) AS mean_{a}_{b}"
            for a, b in term_pairs
        ),
    ]
    scored = samples.withColumn(
        "score", F.expr(_linear_predictor_sql(_to_sql_literals(betas), TERMS))
    ).withColumn("weight", F.exp("score"))
    per_place = scored.groupBy("location_id").agg(*map(F.expr, agg_exprs))
    totals = per_place.selectExpr(
        "sum(fit - total * ln(mass))",
        *(f"sum(seen_{term} - total * mean_{term})" for term in TERMS),
        *(f"sum(total * (mean_{a}_{b} - mean_{a} * mean_{b}))" for a, b in term_pairs),
    )
    log_likelihood, *derivatives = (value or 0 for value in totals.first())
    return _LikelihoodStats(
        log_likelihood,
        np.array(derivatives[: len(TERMS)]),
        np.reshape(derivatives[len(TERMS) :], (len(TERMS), -1)),
    )


def _is_invertible(information: np.ndarray) -> bool:
    variances = np.diag(information)
    return (
        bool((variances > 0).all())
        and np.linalg.det(information) > _COLLINEARITY_TOLERANCE * variances.prod()
    )


def _maximize_likelihood(
    samples: DataFrame, current_stats: _LikelihoodStats
) -> np.ndarray:
    """Run Newton's method, halving any step that lowers the likelihood or overflows."""
    betas = np.zeros(len(TERMS))
    step = np.linalg.solve(current_stats.information, current_stats.gradient)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return betas + step
        trial_stats = _evaluate_likelihood(samples, betas + step)
        if trial_stats.likelihood >= current_stats.likelihood - 1e-12 * abs(
            current_stats.likelihood
        ):
            betas, current_stats = betas + step, trial_stats
            step = np.linalg.solve(current_stats.information, current_stats.gradient)
        else:
            step = step / 2
    raise ArithmeticError("the count model did not converge")
