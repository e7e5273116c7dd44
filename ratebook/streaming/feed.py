"""Stateful streaming queries over the price feed.

Items can arrive days late and must still be included, so neither query has a watermark and state
is never evicted. Use the RocksDB state store on a cluster, as :mod:`ratebook.session` does.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    isnull,
    window,
)

from ratebook.functions.prices import VM_SERVICE
from ratebook.functions.values import is_non_empty
from ratebook.schemas.inputs import PRICE_ITEMS
from ratebook.schemas.rates import RATE_KEY
from ratebook.schemas.table import DECIMAL, TIMESTAMP, Table
from ratebook.sinks.warehouse import Edition, Warehouse
from ratebook.sources.inputs import stream_input
from ratebook.streaming.runner import Pace, publish_batches

RATE_VERSIONS = Table(
    "rate_versions", {**RATE_KEY, "effectivestartdate": "string", "unitprice": DECIMAL}
)
FEED_PROGRESS = Table(
    "feed_progress",
    {
        "run_ts": TIMESTAMP,
        "window_start": TIMESTAMP,
        "item_count": "bigint",
        "vm_items": "bigint",
        "unpriced_items": "bigint",
        "keyless_items": "bigint",
    },
)


def deduplicate_rate_versions(items_df: DataFrame) -> DataFrame:
    """Emit each price version only in the first micro-batch that contains it. Use update mode.

    ``dropDuplicates`` would shuffle every duplicate of a version to one task. Partial aggregation
    combines them before the shuffle; a version is new if it has been seen in only one micro-batch.
    """
    return (
        items_df.filter(col("meterid").isNotNull())
        .withColumn("batch_time", current_timestamp())
        .groupBy(*RATE_VERSIONS.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def stream_rate_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Deduplicate the feed, which repeats every price daily, to one row per price version."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.create(RATE_VERSIONS)

    def append_versions(edition: Edition, batch_df: DataFrame) -> None:
        edition.append(RATE_VERSIONS, batch_df)

    versions_df = deduplicate_rate_versions(
        stream_input(spark, data_dir, PRICE_ITEMS, pace.files_per_batch)
    )
    publish_batches(
        versions_df, warehouse, RATE_VERSIONS.name, append_versions, pace, "update"
    )
    return warehouse.read(RATE_VERSIONS)


def count_items_by_window(
    items_df: DataFrame, window_duration: str = "10 minutes"
) -> DataFrame:
    """Count all items, VM items and items missing a price or key, per run and arrival window."""
    has_keys = is_non_empty(col("armskuname")) & is_non_empty(col("armregionname"))
    return (
        items_df.groupBy("run_ts", window("landed_at", window_duration))
        .agg(
            count("*").alias("item_count"),
            count_if(col("servicename") == VM_SERVICE).alias("vm_items"),
            count_if(isnull("unitprice")).alias("unpriced_items"),
            count_if(~has_keys).alias("keyless_items"),
        )
        .withColumn("window_start", col("window.start"))
        .select(*FEED_PROGRESS.columns)
    )


def stream_feed_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Monitor the price feed's volume and missing values per run in ten-minute windows.

    The table grows with time rather than feed volume, so every micro-batch overwrites it in full.
    """
    warehouse = Warehouse(spark, output_dir)
    warehouse.create(FEED_PROGRESS)

    def overwrite_progress(edition: Edition, batch_df: DataFrame) -> None:
        edition.replace(FEED_PROGRESS, batch_df)

    counts_df = count_items_by_window(
        stream_input(spark, data_dir, PRICE_ITEMS, pace.files_per_batch)
    )
    publish_batches(
        counts_df, warehouse, FEED_PROGRESS.name, overwrite_progress, pace, "complete"
    )
    return warehouse.read(FEED_PROGRESS)
