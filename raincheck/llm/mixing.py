"""Resample sources to target weights with entropy balancing (Hainmueller, 2012), using only DataFrame operations.

Every document starts with a sampling rate of 1. The final rates minimise relative entropy to that baseline, subject
to a target word count per source and a cap on the rate. They have the form ``min(cap, exp(tilt * size))``, where the
per-source exponential tilt minimises a convex dual. The gradient of the dual is the expected word count minus the
target, so Newton's method needs two sums per source in each iteration.

The rates are then rounded to integer copy counts with Pareto sampling (Rosén, 1997). Within each source, documents
are rounded up in an order that favours large fractional parts, as long as this moves the source closer to its target.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from raincheck.llm.corpus import document_id
from raincheck.llm.words import WORD_PATTERN
from raincheck.primitives.ordering import with_rank
from raincheck.primitives.rows import union_all
from raincheck.primitives.skew import salted_join
from raincheck.sources.scratch import keeps_only_result, stage_as_parquet

_MAX_ITERATIONS = 60
_TOLERANCE = 1e-5
_PRIORITY_BUCKETS = 2**14


def word_count(docs: DataFrame) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.coalesce(F.regexp_count(docs["text"], F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, with sources sorted by code point and null last."""
    ranked_sources = with_rank(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "rank"
    )
    weight = F.lit([float(weight) for weight in weight_cycle])[
        ((F.col("rank") - 1) % len(weight_cycle)).cast("int")
    ]
    return ranked_sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A total of ``budget`` times the corpus size is allocated across sources in proportion to the ``(source, weight)``
    rows. Each target is capped at ``max_copies`` times the source size, and the excess is redistributed. The sampled
    size of a source differs from its target by at most half its largest document, and results are deterministic.
    Since a few long documents account for many words, they are dropped first when downsampling and repeated first
    when upsampling.

    Returns one row per input row with ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``,
    ``rate`` and ``copies``. Null is treated as a regular source, and a missing weight defaults to 0. Null texts and
    texts without words have size 0 and no copies. IDs may be null or duplicated; rows with the same ID, source and
    size get the same number of copies and count as one document for the bound above. Empty input returns no rows.

    :param size: expression for document size, such as a token count. Defaults to the word count.
    """
    sized = stage_as_parquet(_select_doc_sizes(docs, size))
    plan = _with_copy_counts(
        sized, _fit_sampling_params(sized, weights, budget, max_copies), max_copies
    )
    return plan.select(
        "doc_id", "origin.source", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
) -> DataFrame:
    """Resample the input rows to the copy counts from ``plan_mix``, preserving all columns."""
    sampling_params = _fit_sampling_params(
        stage_as_parquet(_select_doc_sizes(docs, size)), weights, budget, max_copies
    )
    plan = _with_copy_counts(
        _select_doc_sizes(docs, size, F.struct("*").alias("row")),
        sampling_params,
        max_copies,
    )
    return plan.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def _select_doc_sizes(
    docs: DataFrame, size: Column | None, *extra_cols: Column
) -> DataFrame:
    """Select each document's ID, source and size. The source is wrapped in an ``origin`` struct for null-safe joins."""
    size = (
        word_count(docs) if size is None else F.greatest(size.cast("bigint"), F.lit(0))
    )
    return docs.select(
        document_id(docs),
        F.struct(docs["source"]).alias("origin"),
        size.alias("size"),
        *extra_cols,
    )


@keeps_only_result
def _fit_sampling_params(
    sized: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute ``source_size``, ``target``, ``tilt`` and the rounding ``cutoff`` for each source."""
    # Documents with the same source and size share a rate, so the solver only needs to scan this histogram.
    histogram = stage_as_parquet(
        sized.groupBy("origin", "size").agg(F.sum("size").alias("words"))
    )
    source_sizes = histogram.groupBy("origin").agg(F.sum("words").alias("source_size"))
    weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    targets = _allocate_targets(
        stage_as_parquet(
            source_sizes.join(weights, "origin", "left").fillna(0.0, ["weight"])
        ),
        budget,
        max_copies,
    )
    sampling_params = stage_as_parquet(_solve_tilts(histogram, targets, max_copies))
    return sampling_params.join(
        _compute_priority_cutoffs(sized, sampling_params, max_copies), "origin", "left"
    ).fillna(1.0, ["cutoff"])


def _allocate_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    cap = max_copies * F.col("source_size")
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = words_per_weight * weight > cap
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight, n_capped = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight))),
            F.count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or next_words_per_weight is None:
            return sources.select(
                "origin",
                "source_size",
                F.least(words_per_weight * weight, cap).alias("target"),
            )
        words_per_weight = max(words_per_weight, next_words_per_weight)
        prev_n_capped = n_capped


def _sampling_rate(max_copies: int) -> Column:
    return F.when(
        F.col("size") > 0, F.least(F.expr("exp(tilt * size)"), F.lit(float(max_copies)))
    ).otherwise(0.0)


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve the dual with Newton's method, running one aggregation over the unconverged sources per iteration.

    Steps use the log of the expected word count, which is nearly linear in the tilt. If the cap makes it nonlinear
    enough that a step would leave the interval bracketing the root, the solver falls back to bisection.
    """
    # The true tilt is bounded by the closed-form solution for single-word documents.
    tilt_bound = F.log(F.try_divide("target", "source_size"))
    is_excluded = F.col("target") <= 0
    is_capped = F.col("target") >= max_copies * F.col("source_size")
    state = targets.withColumns(
        {
            "tilt": F.when(is_excluded, -math.inf)
            .when(is_capped, math.inf)
            .otherwise(0.0),
            "low": F.least(tilt_bound, F.lit(0.0)),
            "high": F.greatest(tilt_bound, F.lit(0.0)),
            "done": is_excluded | is_capped,
        }
    )
    converged = [state.filter("done")]
    rate = _sampling_rate(max_copies)
    words = F.col("words")
    for _ in range(_MAX_ITERATIONS):
        source_totals = (
            histogram.join(state.filter("NOT done"), "origin")
            .groupBy(*state.columns)
            .agg(
                F.sum(words * rate).alias("taken"),
                F.sum(F.when(rate < max_copies, words * rate * F.col("size"))).alias(
                    "curvature"
                ),
            )
        )
        bracketed = source_totals.withColumns(
            {
                "done": F.expr(f"abs(taken - target) <= {_TOLERANCE} * target"),
                "low": F.expr("if(taken < target, tilt, low)"),
                "high": F.expr("if(taken > target, tilt, high)"),
                "newton": F.expr(
                    "tilt - ln(taken / target) * try_divide(taken, curvature)"
                ),
            }
        )
        next_tilt_sql = "CASE WHEN done THEN tilt WHEN newton BETWEEN low AND high THEN newton ELSE (low + high) / 2 END"
        observation = Observation()
        next_state = bracketed.withColumn("tilt", F.expr(next_tilt_sql)).select(
            state.columns
        )
        state = stage_as_parquet(
            next_state.observe(observation, F.expr("count_if(NOT done) AS open"))
        )
        if not observation.get["open"]:
            break
        converged.append(state.filter("done"))
        state = state.filter("NOT done")
    return union_all([*converged, state]).select(*targets.columns, "tilt")


def _with_priorities(
    sized: DataFrame, sampling_params: DataFrame, max_copies: int
) -> DataFrame:
    """Add ``rate`` and a ``priority`` in [0, 1], where P(priority < 0.5) equals the fractional part of the rate."""
    with_rates = salted_join(
        sized, sampling_params, ["origin"], spread_by=["doc_id", "size"]
    ).withColumn("rate", _sampling_rate(max_copies))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "size"), 12) + 0.5) / 2**52
    fraction = F.col("rate") - F.floor("rate")
    return with_rates.withColumn(
        "priority",
        uniform
        * (1 - fraction)
        / (uniform * (1 - fraction) + fraction * (1 - uniform)),
    )


def _compute_priority_cutoffs(
    sized: DataFrame, sampling_params: DataFrame, max_copies: int
) -> DataFrame:
    """Compute each source's priority cutoff, at or above which documents get no extra copy.

    To avoid sorting an entire source, cumulative sums over fixed-width priority buckets locate the bucket in which
    the target is reached, and only that bucket is sorted.
    """
    prioritised = _with_priorities(sized, sampling_params, max_copies)
    prioritised = prioritised.withColumn(
        "slice", F.floor(F.col("priority") * _PRIORITY_BUCKETS)
    )
    source_window = Window.partitionBy("origin")
    words_before_bucket = (
        F.sum("whole").over(source_window)
        + F.sum("words").over(source_window.orderBy("slice"))
        - F.col("words")
    )
    cutoff_buckets = (
        prioritised.groupBy("origin", "target", "slice")
        .agg(F.expr("sum(size * floor(rate)) AS whole"), F.sum("size").alias("words"))
        .withColumn(
            "missing", F.greatest(F.col("target") - words_before_bucket, F.lit(0.0))
        )
        .filter("missing < words")
        .groupBy("origin")
        .agg(
            F.min("slice").alias("slice"), F.min_by("missing", "slice").alias("missing")
        )
    )
    overshoots_target = F.sum("words").over(source_window.orderBy("priority")) - F.col(
        "words"
    ) / 2 > F.col("missing")
    return (
        prioritised.join(cutoff_buckets, ["origin", "slice"])
        .groupBy("origin", "slice", "missing", "priority")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "cutoff",
            F.when(overshoots_target, F.col("priority")).otherwise(
                (F.col("slice") + 1) / _PRIORITY_BUCKETS
            ),
        )
        .groupBy("origin")
        .agg(F.least(F.min("cutoff"), F.lit(1.0)).alias("cutoff"))
    )


def _with_copy_counts(
    sized: DataFrame, sampling_params: DataFrame, max_copies: int
) -> DataFrame:
    copies = F.expr("int(floor(rate)) + int(priority < cutoff)")
    return _with_priorities(sized, sampling_params, max_copies).withColumn(
        "copies", copies
    )
