"""Per-place linear regression. With three terms there is a closed-form solution, so one aggregation fits all places."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.functions.numbers import has_multiple_values
from raincheck.models.samples import get_complete_days

TERMS = ("rain", "temp", "weekend")

# Terms are treated as collinear when their correlation matrix has a determinant within floating-point error of zero.
_COLLINEARITY_TOLERANCE = 1e-12


def _covariance_column_name(a: str, b: str) -> str:
    return "cov_" + "_".join(sorted((a, b)))


def _determinant_sql(columns: list[str]) -> str:
    """Build SQL for the determinant of the 3x3 covariance matrix between ``TERMS`` and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance_column_name(term, column) for column in columns] for term in TERMS
    )
    return f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g}))"


def fit_per_place(weather: DataFrame, min_days: int = 20) -> DataFrame:
    """Regress count on rain, temperature and weekend by least squares, returning nulls where the fit is not unique."""
    variables = (*TERMS, "count")
    moments = (
        get_complete_days(weather)
        .groupBy("location_id")
        .agg(
            F.count("*").alias("n_days"),
            (
                has_multiple_values("rain")
                & has_multiple_values("temp")
                & has_multiple_values("weekend")
            ).alias("all_vary"),
            F.collect_list(F.struct(*variables)).alias("days"),
            *(F.expr(f"avg({name}) AS mean_{name}") for name in variables),
            *(
                F.expr(f"covar_pop({a}, {b}) AS {_covariance_column_name(a, b)}")
                for a, b in combinations_with_replacement(variables, 2)
            ),
        )
    )
    determinant = _determinant_sql(list(TERMS))
    variance_product = " * ".join(_covariance_column_name(term, term) for term in TERMS)
    divisor_sql = f"if(all_vary AND {determinant} > {_COLLINEARITY_TOLERANCE} * {variance_product}, {determinant}, NULL) AS divisor"
    cramer_coef_exprs = (
        f"{_determinant_sql(['count' if column == term else column for column in TERMS])} / divisor AS {term}_coef"
        for term in TERMS
    )
    intercept_sql = "mean_count - " + " - ".join(
        f"{term}_coef * mean_{term}" for term in TERMS
    )
    # Compute RMSE from the residuals: subtracting moments causes catastrophic cancellation for near-perfect fits.
    residual_sql = "day.count - intercept - " + " - ".join(
        f"{term}_coef * day.{term}" for term in TERMS
    )
    return (
        moments.filter(f"n_days >= {min_days}")
        .selectExpr("*", divisor_sql)
        .selectExpr("*", *cramer_coef_exprs)
        .selectExpr("*", f"{intercept_sql} AS intercept")
        .selectExpr(
            "location_id",
            "n_days",
            "intercept",
            *(f"{term}_coef" for term in TERMS),
            f"sqrt(aggregate(days, 0D, (total, day) -> total + pow({residual_sql}, 2)) / n_days) AS rmse",
        )
    )
