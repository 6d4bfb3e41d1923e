"""Database-style constraint checks that report violations as ``(rule, row_key, n)`` rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.documents import parse_strict_json
from raincheck.functions.numbers import overflows
from raincheck.operators.readings import STORED_DATATYPES
from raincheck.primitives.rows import with_computed


def _find_rule_violations(
    df: DataFrame, key: str, conditions: Mapping[str, str]
) -> DataFrame:
    rule_exprs = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in conditions.items()
    )
    return df.filter(" OR ".join(conditions.values())).selectExpr(
        f"explode(array_compact(array({rule_exprs}))) AS rule",
        f"string({key}) AS row_key",
        "1L AS n",
    )


def too_long(df: DataFrame, table: str, key: str = "id") -> DataFrame:
    """Report strings that exceed their column's character limit in ``table``."""
    limits = schemas.TEXT_LIMITS[table].items()
    return _find_rule_violations(
        df,
        key,
        {
            f"{table}.{column}.length": f"length({column}) > {limit}"
            for column, limit in limits
        },
    )


def find_not_null_violations(
    df: DataFrame, table: str, columns: Sequence[str], key: str
) -> DataFrame:
    """Report nulls in required columns."""
    return _find_rule_violations(
        df,
        key,
        {f"{table}.{column}.not_null": f"{column} IS NULL" for column in columns},
    )


def find_unique_violations(
    df: DataFrame, table: str, column: str, key: str = "id"
) -> DataFrame:
    """Report values of a unique column that are shared by multiple keys. Nulls are ignored."""
    key_counts = (
        df.dropna(subset=[column, key])
        .groupBy(column)
        .agg(F.count_distinct(key).alias("n"))
    )
    return key_counts.filter("n > 1").selectExpr(
        f"'{table}.{column}.unique' AS rule", f"string({column}) AS row_key", "n"
    )


def count_overflowing_readings(readings: DataFrame) -> DataFrame:
    """Count the readings per place whose value would overflow the storage type."""
    overflow_counts = (
        readings.filter(F.col("datatype").isin(*STORED_DATATYPES) & overflows("value"))
        .groupBy("location_id")
        .count()
    )
    return overflow_counts.selectExpr(
        "'location_weather.value.range' AS rule", "location_id AS row_key", "count AS n"
    )


def extract_incoming_profiles(responses: DataFrame) -> DataFrame:
    """Extract the unvalidated ``id`` and ``login`` from each successful response with a parseable body."""
    successful = responses.filter("http_status BETWEEN 200 AND 299")
    parsed = with_computed(
        successful, "profile", parse_strict_json("body", schemas.PROFILE_BODY)
    )
    return (
        parsed.filter("profile IS NOT NULL")
        .select("seq", "profile.id", "profile.login")
        .distinct()
    )
