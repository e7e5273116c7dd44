"""SKUs added to and removed from the catalog between runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, every, explode, some, when

from ratebook.functions.json_text import parse_json_strings
from ratebook.functions.values import without_null_marker
from ratebook.operators.catalog import filter_named_records
from ratebook.operators.runs import assign_run_comparisons
from ratebook.schemas.inputs import DELIVERIES, SKU_RECORDS
from ratebook.sources.inputs import read_input

# The key includes size because disk SKUs of different sizes share a name.
_LISTING_KEY = ("subscriptionid", "resourcetype", "name", "size", "location")


def detect_listing_changes(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the SKUs ``added`` or ``removed`` in each run, per subscription and region.

    Only runs with a delivery manifest are compared.
    """
    listings = (
        filter_named_records(records)
        .withColumn("size", without_null_marker(col("size")))
        .withColumn("location", explode(parse_json_strings(col("locations"))))
        .filter("location IS NOT NULL")
    )
    change_kind = when(every("is_new"), "added").when(~some("is_new"), "removed")
    return (
        assign_run_comparisons(listings, deliveries)
        .groupBy("run_ts", *_LISTING_KEY, "previous_run")
        .agg(change_kind.alias("change_kind"))
        .filter("change_kind IS NOT NULL")
    )


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the SKUs of any type added or removed between consecutive completed deliveries."""
    records = read_input(spark, data_dir, SKU_RECORDS)
    return detect_listing_changes(records, read_input(spark, data_dir, DELIVERIES))
