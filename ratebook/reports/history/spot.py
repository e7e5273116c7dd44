"""Time series of each offer's Linux spot price."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    get,
    lead,
    lit,
    posexplode,
    sequence,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from ratebook.functions.values import epoch_microseconds
from ratebook.operators.offers import offer_window, spot_observations
from ratebook.schemas.matrix import OFFER_KEY
from ratebook.sources.inputs import read_history

VOLATILITY_WINDOW = timedelta(hours=168)
# A spike is a price above this percentage of the median over the preceding observations.
# BASELINE_OBSERVATIONS must be odd, because the median is taken as the middle element.
SPIKE_THRESHOLD_PERCENT = 150
BASELINE_OBSERVATIONS = 7


def forward_fill_daily_prices(history: DataFrame) -> DataFrame:
    """Forward-fill each offer's latest spot price for every day from first to last observation."""
    run_date = col("run_timestamp").cast("date")
    days_to_fill = coalesce(
        datediff(lead(run_date).over(offer_window()), run_date), lit(1)
    )
    return (
        spot_observations(history)
        .withColumn("days_in_force", days_to_fill)
        .filter("days_in_force > 0")
        .withColumn("age_days", explode(sequence(lit(0), col("days_in_force") - 1)))
        .select(
            *OFFER_KEY,
            date_add(run_date, "age_days").alias("price_date"),
            "spot_price",
            "age_days",
        )
    )


def daily_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular snapshots into a gap-free daily spot price series."""
    return forward_fill_daily_prices(read_history(spark, data_dir))


def compute_rolling_statistics(
    history: DataFrame, lookback: timedelta = VOLATILITY_WINDOW
) -> DataFrame:
    """Compute each offer's rolling spot price statistics over the interval ``(t - lookback, t]``.

    ``stddev_price`` is the sample standard deviation, so it is null for a single observation.
    """
    rolling_window = (
        Window.partitionBy(*OFFER_KEY)
        .orderBy("microseconds")
        .rangeBetween(1 - lookback // timedelta(microseconds=1), Window.currentRow)
    )
    return (
        spot_observations(history)
        .withColumn("microseconds", epoch_microseconds(col("run_timestamp")))
        .withColumn("level", col("spot_price").cast("double"))
        .select(
            *OFFER_KEY,
            "run_timestamp",
            "spot_price",
            count("*").over(rolling_window).alias("observation_count"),
            avg("level").over(rolling_window).alias("mean_price"),
            stddev_samp("level").over(rolling_window).alias("stddev_price"),
            F.min("spot_price").over(rolling_window).alias("lowest_price"),
            F.max("spot_price").over(rolling_window).alias("highest_price"),
        )
    )


def spot_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each offer's spot price level and volatility over a rolling seven-day window."""
    return compute_rolling_statistics(read_history(spark, data_dir))


def find_spikes(history: DataFrame) -> DataFrame:
    """Return the observations that exceed the spike threshold relative to their baseline.

    ``recovered_at`` is the time of the next observation at or below that threshold, if any.
    """

    def is_spike(price: Column) -> Column:
        return price * 100 > col("baseline_price") * SPIKE_THRESHOLD_PERCENT

    # An offer has at most one observation per snapshot, so the collected array stays small.
    observations = sort_array(collect_list(struct("run_timestamp", "spot_price")))
    series, position = col("series"), col("place")
    preceding_observations = F.slice(
        series, position + 1 - BASELINE_OBSERVATIONS, BASELINE_OBSERVATIONS
    )
    baseline = get(
        sort_array(preceding_observations["spot_price"]), BASELINE_OBSERVATIONS // 2
    )
    following_observations = F.slice(series, position + 2, array_size(series))
    recovered_observations = F.filter(
        following_observations, lambda observation: ~is_spike(observation["spot_price"])
    )
    return (
        spot_observations(history)
        .groupBy(*OFFER_KEY)
        .agg(observations.alias("series"))
        .select("*", posexplode(series).alias("place", "observation"))
        .withColumn("baseline_price", when(position >= BASELINE_OBSERVATIONS, baseline))
        .filter(is_spike(col("observation.spot_price")))
        .select(
            *OFFER_KEY,
            "observation.*",
            "baseline_price",
            get(recovered_observations, 0)["run_timestamp"].alias("recovered_at"),
        )
    )


def spot_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spot price spikes and their recovery times."""
    return find_spikes(read_history(spark, data_dir))
