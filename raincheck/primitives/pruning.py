"""Prune a large history table before joining it with a small batch, so downstream steps process less data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.primitives.rows import fits_broadcast


def prune_by_day(
    history: DataFrame, batch: DataFrame, day_col: str = "day"
) -> DataFrame:
    """Filter ``history`` to the ``day`` values in ``batch``. Using literals lets Spark skip the files of other days."""
    days = [
        row.day
        for row in batch.selectExpr("string(date(day)) AS day").distinct().collect()
    ]
    data_type = history.schema[day_col].dataType.simpleString()
    day_literals = ", ".join(["NULL", *(f"{data_type} '{day}'" for day in days if day)])
    return history.filter(
        f"{day_col} IN ({day_literals}) OR ({day_col} IS NULL AND {None in days})"
    )


def prune_by_key(
    history: DataFrame, batch: DataFrame, on: Sequence[str], *, exact: bool = True
) -> DataFrame:
    """Filter ``history`` to the keys in ``batch`` using a null-safe semi join.

    :param exact: set to ``False`` if the next step compares the keys itself. Pruning is then skipped when the keys
        are too large to broadcast, because it would require the same shuffle it is meant to avoid.
    """
    keys = batch.select(
        *(F.col(column).alias(f"_{column}") for column in on)
    ).distinct()
    if not exact and not fits_broadcast(keys):
        return history
    return history.join(
        keys,
        [F.col(column).eqNullSafe(F.col(f"_{column}")) for column in on],
        "left_semi",
    )
