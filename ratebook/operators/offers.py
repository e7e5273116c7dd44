"""Views of the price history with one row per offer and snapshot.

Stored rows may be exact duplicates or differ in memory size. Reports build on these aggregates,
which deduplicate on the map side. Each snapshot then has at most one row per offer, or one per
region for a VM size, so window partitions over either stay small even if the history is skewed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from ratebook.operators.runs import (
    collect_distinct_runs,
    filter_by_runs,
    build_run_calendar,
)
from ratebook.schemas.matrix import MEASURES, OFFER_KEY

SHAPE_COLUMNS = ("vcpus", "instance_memory", "gpus")


def offer_values(history: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Deduplicate to one row per offer and snapshot, taking the maximum of each column."""
    return history.groupBy("run_timestamp", *OFFER_KEY).agg(
        *[F.max(c).alias(c) for c in columns]
    )


def positive_prices(
    history: DataFrame, measure: str, output_col: str = "price"
) -> DataFrame:
    """Return the maximum positive value of ``measure`` per offer and snapshot."""
    priced = history.filter(col(measure) > 0)
    return offer_values(priced, [measure]).withColumnRenamed(measure, output_col)


def spot_observations(history: DataFrame) -> DataFrame:
    """Return the Linux ``spot_price`` per offer and snapshot, where it is positive."""
    return positive_prices(history, "linux_spot_cost", "spot_price")


def offer_shapes(history: DataFrame) -> DataFrame:
    """Return vCPUs, memory, GPUs and the Linux on-demand ``price`` per offer and snapshot."""
    columns = ["vcpus", "instance_memory", "instance_storage", "linux_on_demand_cost"]
    return (
        offer_values(history, columns)
        .withColumnsRenamed(
            {"instance_storage": "gpus", "linux_on_demand_cost": "price"}
        )
        .withColumn("gpus", coalesce("gpus", lit(0)))
    )


def buyable_offers(history: DataFrame) -> DataFrame:
    """Filter :func:`offer_shapes` to rows with positive vCPUs, memory and price."""
    return offer_shapes(history).filter(
        "vcpus > 0 AND instance_memory > 0 AND price > 0"
    )


def get_latest_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the latest ``run_timestamp`` per key and each column's maximum at that timestamp.

    Nulls are not filled from older values. Can be applied incrementally: running it on a previous
    result plus new rows is equivalent to a full recomputation.
    """
    latest = [
        F.max(struct("run_timestamp", name))[name].alias(name) for name in columns
    ]
    return df.groupBy(*keys).agg(F.max("run_timestamp").alias("run_timestamp"), *latest)


def get_latest_snapshot(history: DataFrame) -> DataFrame:
    """Return the rows with the latest ``run_timestamp``."""
    return filter_by_runs(
        history, collect_distinct_runs(history, "run_timestamp")[-1:], "run_timestamp"
    )


def with_calendar(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``run_no`` and ``next_run`` from the history's run calendar."""
    calendar = build_run_calendar(history, "run_timestamp").drop("previous_run")
    return df.join(calendar, "run_timestamp")


def offer_window() -> WindowSpec:
    """Return a window partitioned by offer and ordered by ``run_timestamp``."""
    return Window.partitionBy(*OFFER_KEY).orderBy("run_timestamp")
