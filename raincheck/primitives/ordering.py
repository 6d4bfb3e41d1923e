"""Distributed ranks, running aggregates and medians for data too large to sort in one task.

A plain window sorts a whole table or group in a single task. These functions range-partition the rows into slices,
apply the window within each slice, and propagate state between slices through a summary table of one row per slice.
That table's size is bounded by the number of shuffle partitions, so it is broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from raincheck.primitives.skew import salted_join
from raincheck.sources.scratch import checkpoint

_BLOCK_BITS = 18
_SUPERBLOCK_BITS = 23


def _assign_range_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add the range partition id as ``_slice``. Boundaries are sampled, so checkpoint to keep them stable."""
    return checkpoint(
        df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
    )


def _preceding_slices_window() -> WindowSpec:
    return Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)


def with_rank(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Add a global rank: 1 plus the number of rows that sort strictly earlier.

    Tied rows share a slice. If there can be many ties, pre-aggregate them and pass the count column as ``weight``.
    """
    sliced = _assign_range_slices(df, order)
    row_count = F.sum(weight or F.lit(1))
    sizes = sliced.groupBy("_slice").agg(row_count.alias("_size"))
    offsets = sizes.select(
        "_slice",
        F.coalesce(F.sum("_size").over(_preceding_slices_window()), F.lit(0)).alias(
            "_offset"
        ),
    )
    running_window = Window.partitionBy("_slice").orderBy(*order)
    ties_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    rank = (
        F.col("_offset")
        + row_count.over(running_window)
        - row_count.over(ties_window)
        + 1
    )
    return sliced.join(F.broadcast(offsets), "_slice").select(
        *df.columns, rank.alias(output_col)
    )


def with_running_max(
    df: DataFrame, id_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the running maximum of ``value_col``, ordered by the unique ``id_col`` and including the current row.

    Unique ids bound partition sizes without sampling: ids with the same high bits form a block, and blocks form
    superblocks in the same way. No window partition exceeds a few million rows, and the rows are shuffled once.
    """
    blocked = df.withColumn("_block", F.shiftright(id_col, _BLOCK_BITS))
    blocks = checkpoint(
        blocked.groupBy("_block")
        .agg(F.max(value_col).alias("_max"))
        .withColumn("_slice", F.shiftright("_block", _SUPERBLOCK_BITS))
    )
    superblocks = blocks.groupBy("_slice").agg(F.max("_max").alias("_max"))
    superblock_prefix_max = superblocks.select(
        "_slice", F.max("_max").over(_preceding_slices_window()).alias("_before")
    )
    preceding_window = (
        Window.partitionBy("_slice")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefix_max = blocks.join(superblock_prefix_max, "_slice").select(
        "_block",
        F.greatest("_before", F.max("_max").over(preceding_window)).alias("_before"),
    )
    running_window = (
        Window.partitionBy("_block")
        .orderBy(id_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_max = F.greatest("_before", F.max(value_col).over(running_window))
    return blocked.join(block_prefix_max, "_block").select(
        *df.columns, running_max.alias(output_col)
    )


def fill_forward(
    df: DataFrame, key: str, order: Sequence[str], value_col: str
) -> DataFrame:
    """Forward-fill nulls in ``value_col`` within each key. Wrap the value in a struct to propagate nulls too."""
    sliced = _assign_range_slices(df, [key, *order])
    last_value = F.max_by(F.struct(key, value_col), F.struct(key, *order))
    slice_ends = (
        sliced.filter(F.col(value_col).isNotNull())
        .groupBy("_slice")
        .agg(last_value.alias("_last"))
    )
    slices = sliced.select("_slice").distinct().join(slice_ends, "_slice", "left")
    carryover = slices.select(
        "_slice",
        F.last("_last", ignorenulls=True)
        .over(_preceding_slices_window())
        .alias("_carried"),
    )
    running_window = (
        Window.partitionBy("_slice", key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carryover_value = F.when(
        F.col("_carried")[key] == F.col(key), F.col("_carried")[value_col]
    )
    filled_value = F.coalesce(
        F.last(value_col, ignorenulls=True).over(running_window), carryover_value
    )
    return (
        sliced.join(F.broadcast(carryover), "_slice")
        .withColumn(value_col, filled_value)
        .select(df.columns)
    )


def with_run_number(
    df: DataFrame, key: str, order: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Number the runs of consecutive equal values within each key, starting at 1. Comparison is null-safe."""
    sliced = _assign_range_slices(df, [key, *order]).withColumn(
        "_state", F.struct(key, value_col)
    )
    slice_ends = sliced.groupBy("_slice").agg(
        F.max_by("_state", F.struct(key, *order)).alias("_last")
    )
    prev_ends = slice_ends.select(
        "_slice", F.lag("_last").over(Window.orderBy("_slice")).alias("_entering")
    )
    slice_window = Window.partitionBy("_slice", key).orderBy(*order)
    prev_state = F.coalesce(F.lag("_state").over(slice_window), "_entering")
    flagged = sliced.join(F.broadcast(prev_ends), "_slice").withColumn(
        "_starts", ~F.col("_state").eqNullSafe(prev_state)
    )

    # Only the last key in a slice can continue into the next slice.
    run_counts = flagged.groupBy("_slice", key).agg(
        F.count_if("_starts").alias("_runs")
    )
    last_key_counts = run_counts.groupBy("_slice").agg(
        F.max(key).alias(key), F.max_by("_runs", key).alias("_runs")
    )
    totals = last_key_counts.withColumn(
        "_runs", F.sum("_runs").over(Window.partitionBy(key).orderBy("_slice"))
    )
    offsets = totals.select(
        F.lead("_slice").over(Window.orderBy("_slice")).alias("_slice"), key, "_runs"
    )
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    run_number = F.coalesce("_runs", F.lit(0)) + F.count_if("_starts").over(
        running_window
    )
    return flagged.join(F.broadcast(offsets), ["_slice", key], "left").select(
        *df.columns, run_number.alias(output_col)
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of ``value_col`` per key, for groups of any size. Keys and values must be non-null."""
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_ties"))
    ranked = checkpoint(with_rank(counts, [*keys, value_col], "_rank", weight="_ties"))
    median_ranks = ranked.groupBy(*keys).agg(
        F.expr("min(_rank) + (sum(_ties) - 1) div 2").alias("_lower"),
        F.expr("min(_rank) + sum(_ties) div 2").alias("_upper"),
    )
    joined = salted_join(ranked, median_ranks, keys, spread_by=[value_col])
    return (
        joined.filter("_rank <= _upper AND _rank + _ties > _lower")
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(output_col))
    )
