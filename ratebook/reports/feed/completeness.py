"""Per-run completeness and join coverage checks for the catalog and price feeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    countDistinct,
    count_if,
    lit,
    lower,
    struct,
    to_json,
    when,
)

from ratebook.defaults import SUBSCRIPTION
from ratebook.functions.prices import VM_SERVICE
from ratebook.functions.values import digest, is_non_empty
from ratebook.operators.catalog import get_regional_listings, filter_resource_records
from ratebook.operators.joins import lookup_table
from ratebook.schemas.catalog import VIRTUAL_MACHINES
from ratebook.schemas.inputs import (
    DELIVERIES,
    ITEM_FIELDS,
    PRICE_ITEMS,
    RECORD_FIELDS,
    SKU_RECORDS,
)
from ratebook.sources.inputs import read_input


def audit_deliveries(
    deliveries: DataFrame, records: DataFrame, items: DataFrame
) -> DataFrame:
    """Count each run's manifests and its total, duplicate and late-arriving rows per feed.

    A row is late if it landed after the earliest completion time in the run's manifests.
    """
    manifests = deliveries.groupBy("run_ts").agg(
        count("*").alias("manifest_count"), F.min("completed_at").alias("completed_at")
    )
    completion_times = lookup_table(manifests.drop("manifest_count"))
    record_counts = _count_feed_rows(
        records, ["subscriptionid", *RECORD_FIELDS], completion_times, "record"
    )
    item_counts = _count_feed_rows(items, list(ITEM_FIELDS), completion_times, "item")
    return (
        manifests.join(record_counts, "run_ts", "full")
        .join(item_counts, "run_ts", "full")
        .fillna(0)
        .select(
            *manifests.columns,
            "record_count",
            "item_count",
            "repeated_records",
            "repeated_items",
            "late_records",
            "late_items",
        )
    )


def _count_feed_rows(
    df: DataFrame, hash_columns: list[str], completion_times: DataFrame, entity: str
) -> DataFrame:
    # Detect duplicates by hash, so a 32-byte digest is shuffled instead of the full row.
    return (
        df.select(
            "run_ts",
            "landed_at",
            digest(to_json(struct(*hash_columns))).alias("digest"),
        )
        .join(completion_times, "run_ts", "left")
        .groupBy("run_ts")
        .agg(
            count("*").alias(f"{entity}_count"),
            (count("*") - countDistinct("digest")).alias(f"repeated_{entity}s"),
            count_if(col("landed_at") > col("completed_at")).alias(f"late_{entity}s"),
        )
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's counts of manifests, landed rows, duplicates and late-arriving rows."""
    tables = (DELIVERIES, SKU_RECORDS, PRICE_ITEMS)
    return audit_deliveries(*[read_input(spark, data_dir, table) for table in tables])


def find_coverage_gaps(
    records: DataFrame, items: DataFrame, subscription: str
) -> DataFrame:
    """Return each run's VM offers that appear only in the catalog or only in the price feed.

    ``case_only`` flags offers that have a case-insensitive match in the other feed.
    """
    catalog_offers = get_regional_listings(
        filter_resource_records(records, VIRTUAL_MACHINES, subscription)
    ).select("run_ts", "name", "location", lit(True).alias("is_record"))
    priced_offers = items.filter(
        (col("servicename") == VM_SERVICE)
        & is_non_empty(col("armskuname"))
        & is_non_empty(col("armregionname"))
    ).select("run_ts", "armskuname", "armregionname", lit(False))

    case_insensitive_window = Window.partitionBy(
        "run_ts", lower("name"), lower("location")
    )
    return (
        catalog_offers.union(priced_offers)
        .groupBy("run_ts", "name", "location")
        .agg(
            count("*").alias("row_count"),
            bool_or("is_record").alias("is_listed"),
            bool_or(~col("is_record")).alias("is_priced"),
        )
        .withColumn(
            "case_only",
            F.max("is_listed").over(case_insensitive_window)
            & F.max("is_priced").over(case_insensitive_window),
        )
        .filter("is_listed != is_priced")
        .withColumn(
            "gap_kind", when(col("is_listed"), "no_rate").otherwise("no_catalog")
        )
        .select("run_ts", "name", "location", "gap_kind", "row_count", "case_only")
    )


def join_coverage(
    spark: SparkSession, data_dir: str, subscription: str = SUBSCRIPTION
) -> DataFrame:
    """Find the VM offers that the matrix silently drops: unpriced, unlisted or case-mismatched."""
    records = read_input(spark, data_dir, SKU_RECORDS)
    return find_coverage_gaps(
        records, read_input(spark, data_dir, PRICE_ITEMS), subscription
    )
