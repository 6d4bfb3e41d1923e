"""Statistics on how weather affects activity, computed from the stored weather table.

A wet day has at least 1 mm of rain. Placeholder rows and missing days are treated as unknown, never as dry or
inactive. Places are keyed by id because names are not unique.
"""

from pyspark.sql import DataFrame, SparkSession

from raincheck.analysis import effects
from raincheck.plans.dataset import Dataset


def weather_activity_correlation(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the Pearson correlation of daily activity with rain and with temperature per place.

    Requires at least ten measured days per place and datatype. ``slope`` is in events per millimetre or per degree.
    """
    return effects.compute_pearson_correlation(
        Dataset(spark, folder, warehouse).weather()
    )


def rain_rank_correlation(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the Spearman correlation of rain and activity per place, which is robust to outliers in either.

    Requires at least ten measured days per place. ``n_zero`` counts the days with no rain, which are tied in rank.
    """
    return effects.compute_spearman_correlation(
        Dataset(spark, folder, warehouse).weather()
    )


def rain_lag_correlation(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the correlation of rain and activity at lags from -3 to 3 days.

    A positive ``lag_days`` pairs rain with later activity. Requires at least ten pairs per place and lag.
    """
    return effects.compute_lagged_correlation(
        Dataset(spark, folder, warehouse).weather()
    )


def wet_dry_activity(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Compare mean activity on wet and dry days per place, with Welch's t-statistic.

    Requires at least five wet and five dry days per place. An ``uplift`` of 0.1 means 10% more events on wet days.
    """
    return effects.compare_wet_and_dry_days(Dataset(spark, folder, warehouse).weather())


def rain_effect_bootstrap(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate the mean wet-day uplift with a 95% confidence interval from 1,000 bootstrap resamples of places.

    Places are weighted equally. Sampling is seeded, so the interval is deterministic for the same data.
    """
    return effects.bootstrap_mean_uplift(wet_dry_activity(spark, folder, warehouse))


def weather_band_activity(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Compute activity relative to each place's weekday baseline, by rain band and by temperature band.

    Rain bands start at 0, 1, 5 and 20 mm, and temperature bands are 5 degrees wide. An index of 1 means no effect.
    """
    return effects.compute_activity_by_band(Dataset(spark, folder, warehouse).weather())


def weekday_rain_profile(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Compute relative activity by country, weekday and wet/dry condition, to compare weekend and weekday effects.

    Daily counts are normalized by the place's mean, so that large cities do not outweigh small ones.
    """
    return effects.compute_weekday_profile(Dataset(spark, folder, warehouse).weather())


def wet_spells(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Find runs of at least three consecutive wet days per place, with their mean activity and the dry-day mean."""
    return effects.wet_spells(Dataset(spark, folder, warehouse).weather())


def activity_anomalies(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Detect spikes and drops in a place's daily activity against its trailing 28-day median, with that day's rain.

    A day is flagged if its count is at least three times or at most a third of the median. The median must be at
    least 5 and be based on at least 14 days.
    """
    return effects.detect_anomalies(Dataset(spark, folder, warehouse).weather())
