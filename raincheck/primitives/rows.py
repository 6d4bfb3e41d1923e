"""Small row-level helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_computed(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    With a plain ``withColumn``, the optimizer inlines the expression into every filter that references the column.
    It does not inline the output of a generator.
    """
    return df.select("*", F.explode(F.array(expr)).alias(output_col))


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group.

    Spark applies the limit in every task before the shuffle, so even a huge group shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter(f"_place <= {n}").drop("_place")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the size estimate shown by ``explain("cost")`` is within the session's broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for exploded rows, whose size Spark estimates from the pre-explode row count."""
    return df.hint("merge")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def get_max_id(df: DataFrame, id_col: str = "id") -> int:
    """Return the maximum id, or 0 if there is none."""
    return df.agg(F.max(id_col)).first()[0] or 0


def with_new_ids(df: DataFrame, max_existing_id: int) -> DataFrame:
    """Prepend a unique ``id`` column with values greater than ``max_existing_id``, without a shuffle.

    The ids are not consecutive, and are stable only once the rows are written.
    """
    return df.select(
        (F.monotonically_increasing_id() + (max_existing_id + 1)).alias("id"), "*"
    )


def checksum(columns: Sequence[str]) -> Column:
    """Build an aggregate checksum independent of row order. Hashing skips nulls, so null flags are hashed too."""
    return F.sum(F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(38,0)"))
