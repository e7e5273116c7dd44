"""Streaming queries over incoming price matrix snapshots.

Per-offer state is stored in a warehouse table and committed atomically with the output.
A snapshot touches nearly every offer, so each micro-batch rewrites the state table in full.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ratebook.functions.values import time_literal
from ratebook.operators.offers import (
    get_latest_values,
    offer_window,
    offer_values,
    spot_observations,
)
from ratebook.operators.runs import collect_distinct_runs
from ratebook.schemas.matrix import HISTORY, MEASURES, OFFER_KEY
from ratebook.schemas.table import DECIMAL, TIMESTAMP, Table
from ratebook.sinks.warehouse import Edition, Warehouse
from ratebook.streaming.runner import Pace, consume_table

# Alert when a price is at or below this percentage of the offer's previous low.
ALERT_THRESHOLD_PERCENT = 95

_OFFER_SNAPSHOT_COLUMNS = {
    "name": "string",
    "location": "string",
    "run_timestamp": TIMESTAMP,
}
LATEST_PRICES = Table(
    "latest_prices", {**_OFFER_SNAPSHOT_COLUMNS, **dict.fromkeys(MEASURES, DECIMAL)}
)
SPOT_PRICES = Table(
    "spot_prices",
    {**_OFFER_SNAPSHOT_COLUMNS, "spot_price": DECIMAL},
    partition_by="run_timestamp",
)
SPOT_LOWS = Table(
    "spot_lows", {"name": "string", "location": "string", "spot_price": DECIMAL}
)
SPOT_ALERTS = Table(
    "spot_alerts",
    {**_OFFER_SNAPSHOT_COLUMNS, "spot_price": DECIMAL, "previous_low": DECIMAL},
)


def upsert_latest_prices(edition: Edition, snapshots: DataFrame) -> None:
    """Upsert history rows into the lookup table. An older row never overwrites a newer one."""
    combined_df = edition.read(LATEST_PRICES).union(
        snapshots.select(*LATEST_PRICES.columns)
    )
    edition.replace(LATEST_PRICES, get_latest_values(combined_df, OFFER_KEY))


def stream_latest_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a lookup table of the latest prices per offer, including withdrawn offers."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.create(LATEST_PRICES)
    consume_table(
        data_dir, HISTORY, warehouse, LATEST_PRICES.name, upsert_latest_prices, pace
    )
    return warehouse.read(LATEST_PRICES)


def detect_new_lows(
    observations_df: DataFrame, previous_lows_df: DataFrame
) -> DataFrame:
    """Return observations at or below ``ALERT_THRESHOLD_PERCENT`` of the offer's previous low."""
    # Previous lows have a null timestamp, so they sort before the offer's observations.
    preceding_window = offer_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        observations_df.unionByName(previous_lows_df, allowMissingColumns=True)
        .withColumn("previous_low", F.min("spot_price").over(preceding_window))
        .filter(
            col("spot_price") * 100 <= col("previous_low") * ALERT_THRESHOLD_PERCENT
        )
    )


def raise_alerts(edition: Edition, snapshots: DataFrame) -> None:
    """Append alerts for a micro-batch of history rows and update each offer's minimum price.

    Complete, in-order snapshots only need the stored lows as a baseline. If rows arrive late, all
    alerts from their snapshot onward are recomputed from the stored spot prices.
    """
    runs = collect_distinct_runs(snapshots, "run_timestamp")
    if not runs:
        return
    is_late = any(
        stored_run >= runs[0] for stored_run in edition.partitions(SPOT_PRICES)
    )
    is_before_batch = col("run_timestamp") < time_literal(runs[0])

    edition.append(
        SPOT_PRICES, spot_observations(snapshots).hint("rebalance", "run_timestamp")
    )
    prices_df = edition.read(SPOT_PRICES)
    recent_df = prices_df.filter(~is_before_batch)
    lows_df = edition.read(SPOT_LOWS)
    if is_late:
        recent_df = offer_values(recent_df, ["spot_price"])
        lows_df = _min_price_per_offer(
            offer_values(prices_df.filter(is_before_batch), ["spot_price"])
        )
        edition.replace(SPOT_ALERTS, edition.read(SPOT_ALERTS).filter(is_before_batch))

    edition.append(SPOT_ALERTS, detect_new_lows(recent_df, lows_df))
    edition.replace(
        SPOT_LOWS,
        _min_price_per_offer(recent_df.unionByName(lows_df, allowMissingColumns=True)),
    )


def _min_price_per_offer(prices_df: DataFrame) -> DataFrame:
    return prices_df.groupBy(*OFFER_KEY).agg(F.min("spot_price").alias("spot_price"))


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Alert when an offer's Linux spot price falls 5% or more below its historical minimum."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.create(SPOT_PRICES, SPOT_LOWS, SPOT_ALERTS)
    consume_table(data_dir, HISTORY, warehouse, SPOT_ALERTS.name, raise_alerts, pace)
    return warehouse.read(SPOT_ALERTS)
