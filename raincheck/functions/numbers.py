"""Numeric expressions and aggregates for weather values and activity counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_STORED_VALUE = 99999.99
WET_DAY_THRESHOLD_MM = 1


def to_stored_value(value_col: str) -> Column:
    """Cast a reading to the ``decimal(7,2)`` storage type, rounding half away from zero. Overflow returns null."""
    return F.col(value_col).try_cast("decimal(7,2)")


def overflows(value_col: str) -> Column:
    """Check whether a reading overflows the storage type."""
    return F.col(value_col).isNotNull() & to_stored_value(value_col).isNull()


def is_wet(rain_col: str) -> Column:
    """Check whether rainfall meets the wet-day threshold. Null input returns null."""
    return F.col(rain_col) >= WET_DAY_THRESHOLD_MM


def rain_band(rain_col: str) -> Column:
    """Return the lower bound in mm of the rainfall bucket (dry, light, moderate or heavy). Null input returns null."""
    rain_mm = F.col(rain_col)
    return (
        F.when(rain_mm >= 20, 20)
        .when(rain_mm >= 5, 5)
        .when(rain_mm >= 1, 1)
        .when(rain_mm < 1, 0)
    )


def median_of_sorted(values: str) -> Column:
    """Return the median of a sorted array, averaging the middle two if its length is even. An empty array returns null."""
    return F.expr(
        f"(double(get({values}, (size({values}) - 1) div 2)) + get({values}, size({values}) div 2)) / 2"
    )


def has_multiple_values(value_col: Column | str) -> Column:
    """Check whether a group has multiple distinct values, avoiding the floating-point error of a variance check."""
    return F.min(value_col) < F.max(value_col)


def correlation(x: str, y: str) -> Column:
    """Compute a group's Pearson correlation, or null if either column is constant (``corr`` would divide by zero)."""
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.covar_pop(x, y) / F.sqrt(F.var_pop(x) * F.var_pop(y)),
    )
