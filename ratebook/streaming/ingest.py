"""Streaming ingestion of documents and price deliveries.

An ingest stream reads the run's folder in the landing area, falling back to the landing root. Each
folder has its own checkpoint, so a file is loaded once, under the run active when it arrived.
"""

import hashlib
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ratebook.defaults import RUN_TIME, SUBSCRIPTION
from ratebook.operators.runs import collect_distinct_runs, filter_by_runs
from ratebook.plans.history import put_archived_snapshots
from ratebook.plans.landed import CATALOG_TABLES, append_exports, append_pages
from ratebook.schemas.inputs import DELIVERIES, PRICE_PAGES, SKU_EXPORTS
from ratebook.schemas.matrix import HISTORY
from ratebook.schemas.rates import RATES_FROM_PAGES
from ratebook.sinks.files import Location
from ratebook.sinks.warehouse import Edition, Warehouse
from ratebook.sources.inputs import read_input, stream_input
from ratebook.sources.landing import run_folder
from ratebook.streaming.runner import Pace, consume_table, publish_batches


def _stream_name(
    spark: SparkSession, feed: str, folder: str, subscription: str = ""
) -> str:
    source_key = repr((Location(spark, folder).in_full(), subscription))
    return f"{feed}_{hashlib.sha256(source_key.encode()).hexdigest()[:16]}"


def stream_rates_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    pace: Pace = Pace(),
) -> DataFrame:
    """Load incoming price pages into the run's partition of the rates table, exactly once."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.create(RATES_FROM_PAGES)

    def load_batch(edition: Edition, pages_df: DataFrame) -> None:
        append_pages(edition, pages_df, run_time)

    folder = run_folder(spark, data_dir, run_time)
    stream_df = stream_input(spark, folder, PRICE_PAGES, pace.files_per_batch)
    publish_batches(
        stream_df, warehouse, _stream_name(spark, "rates", folder), load_batch, pace
    )
    return filter_by_runs(
        warehouse.read(RATES_FROM_PAGES), [run_time], "run_timestamp"
    ).drop("id")


def stream_catalog_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: str = SUBSCRIPTION,
    run_time: datetime = RUN_TIME,
    pace: Pace = Pace(),
) -> DataFrame:
    """Route incoming exports to the five catalog tables and return each record's destination."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.create(*CATALOG_TABLES, *[table.rejects for table in CATALOG_TABLES])

    def load_batch(edition: Edition, exports_df: DataFrame) -> None:
        append_exports(edition, exports_df, subscription, run_time)

    folder = run_folder(spark, data_dir, run_time)
    stream_df = stream_input(spark, folder, SKU_EXPORTS, pace.files_per_batch)
    stream_name = _stream_name(spark, "catalog", folder, subscription)
    publish_batches(stream_df, warehouse, stream_name, load_batch, pace)

    edition = warehouse.current()
    routing_dfs = [
        edition.read(table if accepted else table.rejects).select(
            "export_id",
            "record_index",
            lit(table.name).alias("table_name"),
            "name",
            lit(accepted).alias("accepted"),
            "run_timestamp",
        )
        for table in CATALOG_TABLES
        for accepted in (True, False)
    ]
    subscription_exports_df = read_input(spark, folder, SKU_EXPORTS).filter(
        col("subscriptionid") == subscription
    )
    run_df = filter_by_runs(
        reduce(DataFrame.union, routing_dfs), [run_time], "run_timestamp"
    )
    return run_df.join(subscription_exports_df, "export_id", "left_semi").drop(
        "run_timestamp"
    )


def stream_price_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: str = SUBSCRIPTION,
    pace: Pace = Pace(),
) -> DataFrame:
    """Add a snapshot to the history whenever a manifest marks a delivery as complete.

    The stream contains only manifests. A price matrix needs its run's complete feeds, so each
    micro-batch reads them from the archive. A replayed manifest overwrites its snapshot.
    """
    warehouse = Warehouse(spark, output_dir)
    warehouse.create(HISTORY)

    def write_snapshots(edition: Edition, manifests_df: DataFrame) -> None:
        put_archived_snapshots(
            edition, data_dir, collect_distinct_runs(manifests_df), subscription
        )

    consume_table(
        data_dir, DELIVERIES, warehouse, "price_history", write_snapshots, pace
    )
    return warehouse.read(HISTORY)
