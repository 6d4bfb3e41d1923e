"""Skew-aware joins and per-key transforms for hot keys, such as a bot's user id, a common profile text or a city-day.

Hot keys are estimated from a sample. The estimate only affects how work is distributed, never the result. Operators
that can pre-aggregate before a join do that instead and do not need this module.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck.primitives.rows import fits_broadcast
from raincheck.sources.scratch import stage_as_parquet

HOT_KEY_SETTING = "spark.raincheck.hotKeyRows"
HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_HOT_KEY = 50
_SALTS_PER_PARTITION = 4

Step = Callable[[DataFrame], DataFrame]


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))


def build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], weight: int = 1
) -> Column | None:
    """Return a predicate matching keys with too many rows for one task, or ``None`` if there are none.

    Samples ``df`` eagerly, counting each row as ``weight`` rows. A key outside the ``MAX_HOT_KEYS`` largest has under
    0.1% of the rows and is not treated as hot.
    """
    threshold = get_hot_key_threshold(df.sparkSession) / weight
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    key_hash = F.xxhash64(
        *(F.col(key).cast(df.schema[key].dataType.simpleString()) for key in keys)
    )
    counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("digest"))
        .count()
    )
    hot_keys = (
        counts.filter(F.col("count") >= threshold * fraction)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return key_hash.isin([row.digest for row in hot_keys]) if hot_keys else None


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    like: DataFrame | None = None,
    costly: bool = False,
) -> DataFrame:
    """Perform ``df.join(lookup, on, how)``, salting hot keys to avoid skew.

    The rows of each hot key are salted across all shuffle partitions, and only the lookup rows for those keys are
    replicated. A broadcast is never forced; hot key detection is skipped if Spark would broadcast automatically.

    :param spread_by: columns that vary within a key. Their hash is the salt, so a retried task sends each row to
        the same partition.
    :param like: DataFrame to sample for hot keys instead of ``df``, such as the history of a stream.
    :param costly: materialize ``df`` before sampling to avoid recomputing it.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copied lookup rows")
    if fits_broadcast(lookup):
        return df.join(lookup, list(on), how)
    if costly:
        df = stage_as_parquet(df)
    is_hot = build_hot_key_predicate(df if like is None else like, on)
    if is_hot is None:
        return df.join(lookup, list(on), how)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(is_hot, _SALTS_PER_PARTITION * num_partitions).otherwise(1)
    salted = df.withColumn("_salt", F.pmod(F.hash(*spread_by), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def apply_per_key(
    df: DataFrame,
    keys: Sequence[str],
    local_fn: Step,
    distributed_fn: Step,
    weight: int = 1,
) -> DataFrame:
    """Apply a per-key transform, using a separate implementation for hot keys.

    ``local_fn`` receives the rows of non-hot keys, partitioned by key, so its windows and aggregations need no
    further shuffle. ``distributed_fn`` receives the rows of hot keys, rebalanced, and must produce the same result
    without moving a whole key to one task. ``weight`` is the number of rows the transform generates per input row.
    """
    is_hot = build_hot_key_predicate(df, keys, weight)
    if is_hot is None:
        return local_fn(df.repartition(*keys))
    non_hot_result = local_fn(df.filter(~is_hot).repartition(*keys))
    return non_hot_result.unionByName(
        distributed_fn(df.filter(is_hot).hint("rebalance"))
    )
