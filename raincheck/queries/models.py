"""Models fitted to stored weather and event data. Models are saved under ``models``, their scores under ``metrics``."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from raincheck.models import (
    climate,
    count_model,
    country,
    fixed_effects,
    forecast,
    place_regression,
    temperature,
)
from raincheck.plans.dataset import Dataset
from raincheck.sources.scratch import checkpoint


def rain_effect_fixed_effects(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate the effect of rain on activity, controlling for place and date fixed effects.

    Returns one row with ``beta``, the least-squares coefficient from regressing log(count) on log(1 + rain). It is
    null if the fixed effects explain all variation in rain.
    """
    return fixed_effects.fit_rain_elasticity(
        Dataset(spark, folder, warehouse).weather()
    )


def place_weather_regression(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Fit a linear regression of daily activity on rain, temperature and a weekend indicator for each place.

    A place needs at least 20 days with both measurements. Its coefficients are null if its features are collinear.
    """
    return place_regression.fit_per_place(Dataset(spark, folder, warehouse).weather())


def activity_count_model(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Fit and save one Poisson model of activity across all places, and return its rate ratios.

    The ratios are for a wet day, a ten-degree temperature increase, and a weekend day. Each place has its own intercept.
    """
    dataset = Dataset(spark, folder, warehouse)
    model = count_model.fit_count_model(dataset.weather())
    dataset.warehouse.publish("models/activity_counts", model.coefficients)
    return model.rate_ratios


def activity_forecast(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Forecast each place's last two weeks of activity from earlier days, and save the model and its error metrics.

    Weekday and rain are available as features for the holdout period, but counts are not. A place needs at least 28
    training days, whose mean is the ``baseline`` prediction.
    """
    dataset = Dataset(spark, folder, warehouse)
    train_df, holdout_df = forecast.split_history(dataset.weather())
    factors = dataset.warehouse.publish(
        "models/forecast_factors", forecast.fit_factors(train_df)
    )
    levels = dataset.warehouse.publish(
        "models/forecast_levels", forecast.fit_levels(train_df, factors)
    )
    predictions = checkpoint(forecast.predict(holdout_df, factors, levels))
    dataset.warehouse.publish(
        "metrics/forecast", forecast.compute_forecast_errors(predictions)
    )
    return predictions


def impute_missing_temperature(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Impute temperatures for placeholders and holdout days; save estimates and errors separately from measurements.

    Every fifth day of the month is held out so that estimates can be evaluated against its ``actual`` value. A place
    needs at least ten other measured days, whose mean is the ``baseline`` prediction.
    """
    dataset = Dataset(spark, folder, warehouse)
    estimates = temperature.estimate_temperatures(
        dataset.weather(), temperature.is_holdout_day()
    )
    stored_estimates = dataset.warehouse.publish("temperature_estimates", estimates)
    dataset.warehouse.publish(
        "metrics/temperature_estimates",
        temperature.compute_imputation_errors(stored_estimates),
    )
    return stored_estimates


def place_climate_clusters(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Group places into four climate clusters for comparing weather effects, and save the cluster centers.

    The features are the mean and spread of temperature and the fraction of wet days, each based on at least ten days.
    """
    dataset = Dataset(spark, folder, warehouse)
    clustered = climate.cluster_places(
        climate.build_climate_features(dataset.weather())
    )
    dataset.warehouse.publish(
        "models/climate_centres", climate.compute_cluster_centers(clustered)
    )
    return clustered


def infer_user_country(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Predict each active user's country from activity hours and languages, and save the model and its accuracy.

    A user needs at least ten timestamped events. ``role`` gives the train/test split for labeled users, and is
    ``unknown`` for the unlabeled users whose country needs to be inferred.
    """
    dataset = Dataset(spark, folder, warehouse)
    labeled_users = checkpoint(
        country.build_labeled_users(
            dataset.events(), dataset.users(), dataset.geocodes()
        )
    )
    model = country.fit_classifier(labeled_users)
    if model:
        model.save(f"{dataset.warehouse.folder}/models/user_country/{uuid4().hex}")
    predictions = checkpoint(country.predict_countries(labeled_users, model))
    dataset.warehouse.publish(
        "metrics/user_country", country.compute_accuracy(predictions)
    )
    return predictions
