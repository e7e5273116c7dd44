"""One-step-ahead forecasts of each offer's Linux spot price.

Spot prices are mean-reverting, with occasional single-snapshot spikes. One linear model shared by
all offers predicts the next change in log price from two features: the previous price's deviation
from the offer's running mean, and its most recent increase.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, greatest, lag, least, lit, log

from ratebook.models.scores import publish_score
from ratebook.operators.offers import offer_window, spot_observations
from ratebook.operators.regression import fit_ridge, prediction
from ratebook.operators.runs import collect_distinct_runs, filter_by_runs
from ratebook.schemas.matrix import OFFER_KEY
from ratebook.sinks.scratch import materialize
from ratebook.sources.inputs import read_history

TEST_SNAPSHOTS = 7

_FEATURES = ("constant", "above_mean", "last_rise")
# With little history, regularization keeps the weights near 0, which predicts the previous price.
_PENALTY = 0.5
_MAX_LOG_CHANGE = 10.0


def forecast_spot_prices(
    history: DataFrame, test_snapshots: int = TEST_SNAPSHOTS
) -> DataFrame:
    """Forecast the last ``test_snapshots`` snapshots one step ahead, training on earlier ones."""
    runs = collect_distinct_runs(history, "run_timestamp")
    features_df = materialize(_build_lag_features(history))

    train_df = filter_by_runs(features_df, runs[:-test_snapshots], "run_timestamp")
    fitted = fit_ridge(train_df, [], _FEATURES, "log_change", _PENALTY).first()
    weights = {
        f"{name}_weight": lit(fitted[f"{name}_weight"] or 0.0) for name in _FEATURES
    }

    limit = lit(_MAX_LOG_CHANGE)
    log_change = greatest(least(prediction(_FEATURES), limit), -limit)
    return (
        filter_by_runs(features_df, runs[-test_snapshots:], "run_timestamp")
        .withColumns(weights)
        .select(
            *OFFER_KEY,
            "run_timestamp",
            "spot_price",
            "previous_price",
            (col("previous_price") * exp(log_change)).alias("forecast_price"),
        )
    )


def _build_lag_features(history: DataFrame) -> DataFrame:
    """Build features from prior observations only, dropping each offer's first observation."""
    window = offer_window()
    log_price = col("level")
    prev_log_price = lag(log_price).over(window)
    running_mean = avg(log_price).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    columns = {
        "previous_price": lag("spot_price").over(window),
        "log_change": log_price - prev_log_price,
        "constant": lit(1.0),
        "above_mean": prev_log_price - running_mean,
        "last_rise": greatest(
            prev_log_price - lag(log_price, 2).over(window), lit(0.0)
        ),
    }
    observations = spot_observations(history).withColumn("level", log("spot_price"))
    return (
        observations.withColumns(columns)
        .filter("previous_price IS NOT NULL")
        .drop("level")
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Compute the mean squared log error of the model and of a previous-price baseline."""

    def mean_squared_log_error(prediction_col: str) -> Column:
        return avg(F.pow(log(prediction_col) - log("spot_price"), 2))

    return forecasts.agg(
        count("*").alias("forecasts"),
        mean_squared_log_error("forecast_price").alias("model_error"),
        mean_squared_log_error("previous_price").alias("previous_price_error"),
    )


def spot_price_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast spot prices for the last week of history and publish the error metrics."""
    forecasts = forecast_spot_prices(read_history(spark, data_dir))
    publish_score("spot_forecast_error", forecast_error(forecasts), output_dir)
    return forecasts
