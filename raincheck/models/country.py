"""Predict a user's country from their active hours and repository languages with a naive Bayes classifier."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.operators.activity import authors, join_users_by_text
from raincheck.operators.geocodes import countries_by_text

MIN_EVENTS = 10

_HOURS_PER_DAY = 24
# Hashing languages into a fixed number of buckets bounds each user's token list regardless of language cardinality.
_NUM_LANGUAGE_BUCKETS = 512
_NUM_FEATURES = 4096
_SMOOTHING = 0.05


def build_activity_features(events: DataFrame) -> DataFrame:
    """Return the event count and ``habits`` (hour-of-day and language tokens) per ``userid`` with enough dated events.

    Token frequencies are log-scaled because events within a session are highly correlated.
    """
    language_token_sql = f"if(repolanguage != '', {_HOURS_PER_DAY} + pmod(hash(repolanguage), {_NUM_LANGUAGE_BUCKETS}), NULL)"
    return (
        events.filter("createdat IS NOT NULL")
        .selectExpr(
            "userid", f"explode(array(hour(createdat), {language_token_sql})) AS habit"
        )
        .filter("habit IS NOT NULL")
        .groupBy("userid", "habit")
        .count()
        .groupBy("userid")
        .agg(
            F.expr(f"sum(count) FILTER (WHERE habit < {_HOURS_PER_DAY})").alias(
                "n_events"
            ),
            F.expr(
                "flatten(collect_list(array_repeat(habit, int(ceil(log2(1 + count))))))"
            ).alias("habits"),
        )
        .filter(f"n_events >= {MIN_EVENTS}")
    )


def build_labeled_users(
    events: DataFrame, users: DataFrame, geocodes: DataFrame
) -> DataFrame:
    """Return active users with features, ``known_country`` and ``role``, holding out every fifth labelled user."""
    user_countries = join_users_by_text(users, countries_by_text(geocodes), "location")
    split_sql = "CASE WHEN country IS NULL THEN 'unknown' WHEN user_id % 5 = 0 THEN 'test' ELSE 'train' END AS role"
    return (
        build_activity_features(events)
        .join(authors(users).select("userid", "user_id"), "userid")
        .join(user_countries, "userid", "left")
        .selectExpr(
            "user_id", "n_events", "country AS known_country", split_sql, "habits"
        )
    )


def fit_classifier(labeled_users: DataFrame) -> PipelineModel | None:
    """Fit a ``habits`` to ``predicted_country`` pipeline on the training split, or return ``None`` if it is empty."""
    training = labeled_users.filter("role = 'train'")
    label_indexer = StringIndexer(
        inputCol="known_country", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(training)
    if not label_indexer.labels:
        return None
    hashing_tf = HashingTF(
        inputCol="habits", outputCol="features", numFeatures=_NUM_FEATURES
    )
    classifier = NaiveBayes(smoothing=_SMOOTHING).fit(
        hashing_tf.transform(label_indexer.transform(training))
    )
    label_converter = IndexToString(
        inputCol="prediction",
        outputCol="predicted_country",
        labels=label_indexer.labels,
    )
    return PipelineModel([hashing_tf, classifier, label_converter])


def predict_countries(
    labeled_users: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Add ``predicted_country`` for each user and drop the ``habits`` column."""
    predictions = (
        model.transform(labeled_users)
        if model
        else labeled_users.selectExpr("*", "string(NULL) AS predicted_country")
    )
    return predictions.select(*labeled_users.columns, "predicted_country").drop(
        "habits"
    )


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute test accuracy for the model and for a baseline that predicts the training split's majority class."""
    per_country = predictions.groupBy("known_country").agg(
        F.expr("count_if(role = 'train') AS n_train"),
        F.expr("count_if(role = 'test') AS n_test"),
        F.expr(
            "count_if(role = 'test' AND predicted_country = known_country) AS n_right"
        ),
    )
    return per_country.selectExpr(
        "coalesce(sum(n_test), 0) AS n_users",
        "try_divide(sum(n_right), sum(n_test)) AS model_accuracy",
        "try_divide(min_by(n_test, struct(-n_train, known_country)), sum(n_test)) AS baseline_accuracy",
    )
