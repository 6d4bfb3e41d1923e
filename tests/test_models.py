"""Test models against dense NumPy reference fits and check their accuracy on holdout data."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from raincheck import schemas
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
from raincheck.queries import models
from tests import builders as b
from tests.support import assert_rows, collect_sorted_rows


def create_weather_df(spark, rows):
    return b.create_df(spark, schemas.LOCATION_WEATHER, b.weather_rows(rows))


def rain_and_temp_rows(place, day, rain, temp, count):
    return [
        (place, b.january(day), "PRCP", rain, count),
        (place, b.january(day), "TAVG", temp, 999),
    ]


def get_complete_days(weather) -> pd.DataFrame:
    pdf = weather.toPandas().dropna(subset="value").astype({"value": float})
    rain = pdf[pdf.datatype == "PRCP"]
    temps = pdf[pdf.datatype == "TAVG"]
    days = rain.merge(temps, on=["location_id", "day"], suffixes=("", "_t"))
    return days.assign(
        rain=days.value, temp=days.value_t, weekend=(days.day.dt.dayofweek >= 5) * 1.0
    )


def fit_dense_fixed_effects(weather) -> tuple:
    pdf = weather.where("datatype = 'PRCP' AND value >= 0 AND count > 0").toPandas()
    dummies = (
        np.hstack([pd.get_dummies(pdf.location_id), pd.get_dummies(pdf.day)]) * 1.0
    )
    design = np.c_[np.log1p(pdf.value.astype(float)), dummies]
    y = np.log(pdf["count"].astype(float))
    coefs, _, rank, _ = np.linalg.lstsq(design, y)
    beta = coefs[0] if rank > np.linalg.matrix_rank(dummies) else None
    return (
        len(pdf),
        pdf.location_id.nunique(),
        pdf.day.nunique(),
        beta,
        np.sqrt(np.mean((y - design @ coefs) ** 2)),
    )


@pytest.fixture(params=["sample", "odd"])
def stored_weather(spark, request):
    return Dataset(spark, request.getfixturevalue(request.param)).weather()


def test_fixed_effects_match_dummy_variable_regression(stored_weather):
    assert_rows(
        fixed_effects.fit_rain_elasticity(stored_weather),
        [fit_dense_fixed_effects(stored_weather)],
    )


PANELS = {
    "places that barely overlap": lambda p, d: 2 * p <= d < 2 * p + 4
    and (p * d) % 7 + 1,
    "two groups without a common day": lambda p, d: (p < 3) == (d < 7)
    and (p * d) % 5 + 1,
    "rain that is the same everywhere": lambda p, d: (p + d) % 4 and d + 1,
    "rain that never changes": lambda p, d: (p + d) % 4 and p + 0.7,
    "one place with many days to itself": lambda p, d: (p == 0 or d < 4)
    and (p * d) % 5 + d % 3 + 1,
    "a single place": lambda p, d: p == 0 and d + 1,
}


@pytest.mark.parametrize("panel", PANELS)
def test_fixed_effects_on_unbalanced_and_degenerate_panels(spark, panel):
    cells = [(p, d, PANELS[panel](p, d)) for p in range(6) for d in range(14)]
    weather = create_weather_df(
        spark,
        [
            (f"P{p}", b.january(d), "PRCP", rain, (p + 3) * (d + 2) % 11 + 1)
            for p, d, rain in cells
            if rain
        ],
    )
    assert_rows(
        fixed_effects.fit_rain_elasticity(weather), [fit_dense_fixed_effects(weather)]
    )


def test_place_regressions_match_least_squares(stored_weather):
    expected = []
    for place, days in get_complete_days(stored_weather).groupby("location_id"):
        design = np.c_[np.ones(len(days)), days[["rain", "temp", "weekend"]]]
        coefs, rss, rank, _ = np.linalg.lstsq(design, days["count"])
        if len(days) >= 20:
            expected.append(
                (
                    place,
                    len(days),
                    *(
                        [*coefs, np.sqrt(rss[0] / len(days))]
                        if rank == 4
                        else [None] * 5
                    ),
                )
            )
    assert_rows(place_regression.fit_per_place(stored_weather), expected)


def test_perfect_fit_is_exact_and_collinear_terms_return_nulls(spark):
    rows = [
        row
        for d in range(30)
        for row in rain_and_temp_rows(
            "exact", d, d % 4, d * d % 13, 1000 + 2 * (d % 4) + 3 * (d * d % 13)
        )
    ]
    rows += [
        row
        for d in range(30)
        for row in rain_and_temp_rows("collinear", d, d * 0.1, 7.3 - d * 0.3, d % 5)
    ]
    expected = [
        ("exact", 30, 1000.0, 2.0, 3.0, 0.0, 0.0),
        ("collinear", 30, *[None] * 5),
    ]
    assert_rows(
        place_regression.fit_per_place(create_weather_df(spark, rows)), expected
    )


def assert_maximum_likelihood(weather) -> None:
    """Assert the Poisson fit is the MLE: residuals are orthogonal to every term and sum to zero per place."""
    model = count_model.fit_count_model(weather)
    coefficients = {
        place or term: value for term, value, place in model.coefficients.collect()
    }
    days = get_complete_days(weather).query("count > 0")
    design = np.c_[days.rain >= 1, days.temp / 10, days.weekend]
    betas = np.array([coefficients[term] for term in count_model.TERMS])
    residuals = days["count"] - np.exp(
        days.location_id.map(coefficients) + design @ betas
    )
    assert np.abs(residuals @ design / (days["count"] @ np.abs(design))).max() < 1e-9
    assert np.abs(residuals.groupby(days.location_id).sum()).max() < 1e-6
    assert_rows(
        model.rate_ratios,
        [
            (term, np.exp(beta), len(days))
            for term, beta in zip(count_model.TERMS, betas)
        ],
    )


def test_count_model_maximises_likelihood(stored_weather):
    assert_maximum_likelihood(stored_weather)


def test_count_model_converges_with_count_and_temperature_outliers(spark):
    rows = [
        row
        for d in range(1, 40)
        for row in rain_and_temp_rows(
            "P", d, 5 * (d % 19 == 0), d % 7, 5000 if d == 19 else 1 + d % 2
        )
    ]
    assert_maximum_likelihood(
        create_weather_df(spark, rows + rain_and_temp_rows("P", 40, 0, 9999, 3))
    )


def test_count_model_returns_null_ratios_when_rain_is_constant_per_place(spark):
    rows = [
        row
        for d in range(14)
        for p in (0, 1)
        for row in rain_and_temp_rows(f"P{p}", d, 5 * p, d, d + 1)
    ]
    assert_rows(
        count_model.fit_count_model(create_weather_df(spark, rows)).rate_ratios,
        [(term, None, 28) for term in count_model.TERMS],
    )


def fit_and_predict(weather):
    training, holdout = forecast.split_history(weather)
    factors = forecast.fit_factors(training)
    return forecast.predict(holdout, factors, forecast.fit_levels(training, factors))


def test_forecasts_cover_last_two_weeks_without_target_leakage(stored_weather):
    rain = stored_weather.where("datatype = 'PRCP'").toPandas()
    start = rain.day.max() - pd.Timedelta(days=13)
    training_stats = (
        rain[rain.day < start]
        .groupby("location_id")["count"]
        .agg(["size", "mean"])
        .query("size >= 28")
    )
    holdout = rain[rain.day >= start].join(
        training_stats, on="location_id", how="inner"
    )
    predictions = fit_and_predict(stored_weather)
    assert_rows(
        predictions.drop("predicted"),
        zip(
            holdout.location_id, holdout.day.dt.date, holdout["count"], holdout["mean"]
        ),
    )
    assert all(0 <= row[-1] < np.inf for row in collect_sorted_rows(predictions))

    perturbed = stored_weather.withColumn(
        "count", F.expr(f"if(day >= '{start}', count * 9 + 4, count)")
    )
    assert_rows(fit_and_predict(perturbed).drop("actual"), predictions.drop("actual"))


def read_metrics(warehouse, name: str):
    return warehouse.spark.read.parquet(f"{warehouse.folder}/metrics/{name}").first()


def test_forecast_beats_mean_baseline(spark, sample, warehouse):
    pdf = models.activity_forecast(spark, sample, warehouse.folder).toPandas()
    model_error, baseline_error = (
        ((pdf[column] - pdf.actual).abs() / pdf.baseline.clip(lower=1)).mean()
        for column in ("predicted", "baseline")
    )
    assert len(pdf) >= 200 and model_error <= 0.95 * baseline_error
    assert read_metrics(warehouse, "forecast")[:3] == pytest.approx(
        (len(pdf), model_error, baseline_error)
    )


def test_temperature_estimates_cover_missing_and_holdout_days_without_leakage(
    stored_weather,
):
    pdf = stored_weather.where("datatype = 'TAVG'").toPandas()
    is_target = pdf.value.isna() | (pdf.day.dt.day % 5 == 0)
    training = pdf[~is_target].astype({"value": float})
    training_stats = (
        training.groupby("location_id").value.agg(["size", "mean"]).query("size >= 10")
    )
    targets = pdf[is_target].join(training_stats, on="location_id", how="inner")
    estimates = temperature.estimate_temperatures(
        stored_weather, temperature.is_holdout_day()
    )
    assert_rows(
        estimates.drop("estimate"),
        zip(targets.location_id, targets.day.dt.date, targets.value, targets["mean"]),
    )
    assert np.isfinite([row[-1] for row in collect_sorted_rows(estimates)]).all()

    perturbed = stored_weather.withColumn(
        "value",
        F.when(temperature.is_holdout_day(), -F.col("value")).otherwise(F.col("value")),
    )
    assert_rows(
        temperature.estimate_temperatures(perturbed, temperature.is_holdout_day()).drop(
            "actual"
        ),
        estimates.drop("actual"),
    )


def test_temperature_estimates_beat_mean_baseline(spark, sample, warehouse):
    pdf = (
        models.impute_missing_temperature(spark, sample, warehouse.folder)
        .toPandas()
        .dropna(subset="actual")
    )
    model_mae, baseline_mae = (
        (pdf[column] - pdf.actual.astype(float)).abs().mean()
        for column in ("estimate", "baseline")
    )
    assert len(pdf) >= 200 and model_mae <= 0.7 * baseline_mae
    assert read_metrics(warehouse, "temperature_estimates")[:3] == pytest.approx(
        (len(pdf), model_mae, baseline_mae)
    )


def test_climate_clustering_converges(stored_weather):
    places = (
        climate.cluster_places(climate.build_climate_features(stored_weather))
        .toPandas()
        .set_index("location_id")
        .sort_index()
    )
    values = (
        stored_weather.toPandas()
        .astype({"value": float})
        .dropna(subset="value")
        .set_index("location_id")
    )
    temps = values.value[values.datatype == "TAVG"].groupby(level=0)
    wet_days = (values.value[values.datatype == "PRCP"] >= 1).groupby(level=0)
    columns = [
        temps.mean()[temps.size() >= 10],
        temps.std(ddof=0),
        wet_days.mean()[wet_days.size() >= 10],
    ]
    features = pd.concat(columns, axis=1).dropna()
    assert_rows(places[list(climate.FEATURES)].itertuples(), features.itertuples())

    points = ((features - features.mean()) / features.std(ddof=0)).sort_index()
    centroids = points.groupby(places.cluster).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and (squared_distances.argmin(axis=1) == places.cluster).all()
    )
    assert squared_distances.min(axis=1).sum() <= 0.6 * (points**2).to_numpy().sum()


def test_few_distinct_climates_each_get_a_cluster(spark):
    schema = "location_id string, mean_temp double, temp_sd double, wet_share double"
    features = b.create_df(
        spark,
        schema,
        [("A", 1.0, 2.0, 0.1), ("B", 1.0, 2.0, 0.1), ("C", 9.0, 2.0, 0.1)],
    )
    assert_rows(
        climate.cluster_places(features).select("location_id", "cluster"),
        [("A", 0), ("B", 0), ("C", 1)],
    )


def test_country_classifier_beats_majority_class_baseline(spark, data_dir, warehouse):
    users = models.infer_user_country(
        spark, str(data_dir / "sf0.1"), warehouse.folder
    ).toPandas()
    train = users[users.role == "train"]
    test = users[users.role == "test"]
    accuracy = (test.known_country == test.predicted_country).mean()
    baseline_accuracy = (test.known_country == train.known_country.mode()[0]).mean()
    assert len(test) >= 200 and accuracy >= baseline_accuracy + 0.1
    assert users.predicted_country.isin(train.known_country).all()
    assert read_metrics(warehouse, "user_country")[:3] == pytest.approx(
        (len(test), accuracy, baseline_accuracy)
    )
    assert PipelineModel.load(
        str(next(Path(warehouse.folder, "models/user_country").iterdir()))
    ).stages


def test_holdout_country_labels_do_not_leak_into_training(spark, tmp_path):
    user_locations = {1: "A", 2: "B", 5: "C", 7: None, 8: "A"}
    events = [
        b.event(100 * i + n, str(i), b.january(n, 3 if i in (1, 5) else 15))
        for i in user_locations
        for n in range(9 if i == 8 else 10)
    ]
    input_dir = b.write_inputs(
        tmp_path,
        gh_events=[*events, b.event(0, "8", None)],
        users=[b.user(i, location) for i, location in user_locations.items()],
        locations=[b.city(text, text, country=text * 2) for text in "ABC"],
    )
    expected = [
        (1, 10, "AA", "train", "AA"),
        (2, 10, "BB", "train", "BB"),
        (5, 10, "CC", "test", "AA"),
        (7, 10, None, "unknown", "BB"),
    ]
    assert_rows(models.infer_user_country(spark, input_dir), expected)


def test_single_training_country_is_predicted_for_all_users(spark):
    schema = "user_id bigint, known_country string, role string, habits array<int>"
    labelled = b.create_df(
        spark, schema, [(1, "AA", "train", [1]), (2, None, "unknown", [2])]
    )
    assert_rows(
        country.predict_countries(labelled, country.fit_classifier(labelled)).select(
            "predicted_country"
        ),
        [("AA",)] * 2,
    )
