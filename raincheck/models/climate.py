"""K-means clustering of places by climate."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.functions.numbers import is_wet, has_multiple_values
from raincheck.operators.readings import RAIN, TEMPERATURE
from raincheck.sources.scratch import checkpoint

FEATURES = ("mean_temp", "temp_sd", "wet_share")

_MAX_KMEANS_RUNS = 6
_MAX_ITERATIONS = 300
_CONSTANT_FEATURE_TOLERANCE = 1e-9


def build_climate_features(weather: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute temperature mean and stddev and the wet-day share for places with enough readings of both types."""
    temperature = F.when(
        F.col("datatype") == TEMPERATURE, F.col("value").cast("double")
    )
    wet_indicator = F.when(F.col("datatype") == RAIN, is_wet("value").cast("double"))
    place_stats = weather.groupBy("location_id").agg(
        F.avg(temperature).alias("mean_temp"),
        F.when(has_multiple_values(temperature), F.stddev_pop(temperature))
        .otherwise(0.0)
        .alias("temp_sd"),
        F.avg(wet_indicator).alias("wet_share"),
        F.least(F.count(temperature), F.count(wet_indicator)).alias("n_days"),
    )
    return place_stats.filter(f"n_days >= {min_days}").drop("n_days")


def cluster_places(features: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Add a ``cluster`` column by running k-means on the standardised features. No cluster is empty."""
    points = _standardize_features(checkpoint(features))
    distinct_points = sorted(
        row.point for row in points.select("point").distinct().take(n_clusters + 1)
    )
    if len(distinct_points) <= n_clusters:
        cluster_id = (
            F.array_position(
                F.lit(distinct_points).cast("array<array<double>>"), F.col("point")
            )
            - 1
        )
        return points.select(*features.columns, cluster_id.cast("int").alias("cluster"))
    points = points.withColumn("point", array_to_vector("point"))
    return _fit_best_kmeans(points, n_clusters).transform(points).drop("point")


def _fit_best_kmeans(points: DataFrame, n_clusters: int) -> KMeansModel:
    """Fit k-means with several seeds to avoid poor local optima, stopping early once half the variance is explained."""
    candidates = []
    for seed in range(_MAX_KMEANS_RUNS):
        kmeans = KMeans(
            featuresCol="point",
            predictionCol="cluster",
            k=n_clusters,
            seed=seed,
            maxIter=_MAX_ITERATIONS,
        )
        model = kmeans.fit(points)
        sizes = model.summary.clusterSizes
        if all(sizes) and model.summary.trainingCost <= sum(sizes) * len(FEATURES) / 2:
            return model
        if all(sizes):
            candidates.append(model)
    if not candidates:
        raise ArithmeticError(f"k-means did not find {n_clusters} clusters")
    return min(candidates, key=lambda model: model.summary.trainingCost)


def _standardize_features(features: DataFrame) -> DataFrame:
    """Add a ``point`` array of z-scores, rounded so that places differing only by floating-point noise are equal."""
    moments = features.select(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    z_scores = (
        (
            F.round((F.col(name) - mean) / stddev, 9)
            if (stddev or 0) > _CONSTANT_FEATURE_TOLERANCE
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(FEATURES, moments)
    )
    return features.withColumn("point", F.array(*z_scores))


def compute_cluster_centers(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and its centroid in the original feature units."""
    return clustered.groupBy("cluster").agg(
        F.count("*").alias("n_places"), *(F.avg(name).alias(name) for name in FEATURES)
    )
