"""Restate published snapshots for late-arriving data that landed after its run's manifest."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from ratebook.defaults import SUBSCRIPTION
from ratebook.operators.joins import lookup_table
from ratebook.operators.matrix import archived_matrix
from ratebook.operators.projection import explode_variants
from ratebook.operators.runs import collect_distinct_runs, filter_by_runs
from ratebook.plans.history import put_snapshots
from ratebook.schemas.inputs import DELIVERIES, PRICE_ITEMS, SKU_RECORDS
from ratebook.schemas.matrix import HISTORY, MEASURES
from ratebook.schemas.table import DECIMAL, Table
from ratebook.sinks.scratch import materialize
from ratebook.sinks.warehouse import Warehouse
from ratebook.sources.inputs import read_input

_ROW_KEY = (
    "run_timestamp",
    "name",
    "location",
    "instance_memory",
    "vcpus",
    "instance_storage",
)

FIRST_SNAPSHOTS = Table(
    "first_snapshots", HISTORY.columns, partition_by="run_timestamp"
)
CORRECTIONS = Table(
    "price_corrections",
    {
        **{name: HISTORY.columns[name] for name in _ROW_KEY},
        "measure_name": "string",
        "old_price": DECIMAL,
        "new_price": DECIMAL,
        "is_new_row": "boolean",
    },
    partition_by="run_timestamp",
)


def price_corrections(original_df: DataFrame, restated_df: DataFrame) -> DataFrame:
    """Diff two versions of a price matrix, returning one row per key and changed measure."""

    def pack_measures(matrix: DataFrame, alias: str) -> DataFrame:
        return matrix.select(*_ROW_KEY, struct(*MEASURES).alias(alias))

    unpivoted_measures = explode_variants(
        {
            "measure_name": name,
            "old_price": col(f"old.{name}"),
            "new_price": col(f"new.{name}"),
        }
        for name in MEASURES
    )
    return (
        pack_measures(original_df, "old")
        .unionByName(pack_measures(restated_df, "new"), allowMissingColumns=True)
        .groupBy(*_ROW_KEY)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .select(*_ROW_KEY, unpivoted_measures, isnull("old").alias("is_new_row"))
        .filter("old_price IS DISTINCT FROM new_price")
    )


def matrix_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: str = SUBSCRIPTION,
) -> DataFrame:
    """Restate snapshots affected by late-arriving rows and return the price corrections.

    A completed run missing from the history is first published as of its earliest manifest.
    Snapshots changed by late rows are then overwritten in a separate commit, so a failure leaves
    the original version readable. Corrections are always computed against that original version.
    """
    deliveries = read_input(spark, data_dir, DELIVERIES)
    cutoffs = lookup_table(
        deliveries.groupBy("run_ts").agg(F.min("completed_at").alias("cutoff"))
    )
    records, items = (
        read_input(spark, data_dir, table)
        .join(cutoffs, "run_ts")
        .withColumn("is_late", col("landed_at") > col("cutoff"))
        for table in (SKU_RECORDS, PRICE_ITEMS)
    )

    def build_matrix(runs: list, predicate: Column) -> DataFrame:
        feeds = (filter_by_runs(df, runs).filter(predicate) for df in (records, items))
        return archived_matrix(*feeds, subscription)

    warehouse = Warehouse(spark, output_dir)
    warehouse.create(HISTORY, FIRST_SNAPSHOTS, CORRECTIONS)
    if new_runs := sorted(
        set(collect_distinct_runs(cutoffs))
        - set(warehouse.current().partitions(HISTORY))
    ):
        with warehouse.update() as edition:
            put_snapshots(edition, build_matrix(new_runs, ~col("is_late")), new_runs)

    late_records, late_items = (
        df.filter("is_late").select("run_ts") for df in (records, items)
    )
    if late_runs := collect_distinct_runs(late_records.union(late_items)):
        _restate_snapshots(
            warehouse, materialize(build_matrix(late_runs, lit(True))), late_runs
        )
    return warehouse.read(CORRECTIONS)


def _restate_snapshots(
    warehouse: Warehouse, restated_df: DataFrame, runs: list
) -> None:
    edition = warehouse.current()
    published_df = filter_by_runs(edition.read(HISTORY), runs, "run_timestamp")
    changed_runs = collect_distinct_runs(
        restated_df.subtract(published_df), "run_timestamp"
    )
    if not changed_runs:
        return
    # An empty original snapshot has no partition directory, so check the corrections table too.
    already_restated = {
        *edition.partitions(FIRST_SNAPSHOTS),
        *edition.partitions(CORRECTIONS),
    }
    edition.append(
        FIRST_SNAPSHOTS,
        filter_by_runs(
            published_df, set(changed_runs) - already_restated, "run_timestamp"
        ),
    )
    original_df, restated_df = (
        filter_by_runs(df, changed_runs, "run_timestamp")
        for df in (edition.read(FIRST_SNAPSHOTS), restated_df)
    )
    put_snapshots(edition, restated_df, changed_runs)
    edition.clear(CORRECTIONS, partitions=changed_runs)
    edition.append(CORRECTIONS, price_corrections(original_df, restated_df))
    edition.publish()
