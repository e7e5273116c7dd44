"""Reports on VM size availability and regional feature coverage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    array_size,
    col,
    count,
    count_if,
    exists,
    explode_outer,
    inline,
    lower,
    some,
    when,
)

from ratebook.defaults import SUBSCRIPTION
from ratebook.functions.json_text import parse_json_objects
from ratebook.operators.capabilities import (
    parse_distinct_capabilities,
    with_capabilities,
)
from ratebook.operators.catalog import (
    get_regional_listings,
    filter_named_records,
    filter_resource_records,
)
from ratebook.operators.matrix import archived_matrix
from ratebook.operators.sizing import spread
from ratebook.schemas.catalog import VIRTUAL_MACHINES
from ratebook.schemas.inputs import PRICE_ITEMS, SKU_RECORDS
from ratebook.sources.inputs import read_input

_LOCATION_INFO_SCHEMA = "location string, zones array<string>"
_RESTRICTION_SCHEMA = (
    "type string, values array<string>, restrictionInfo struct<zones array<string>>, "
    "reasonCode string"
)
_FEATURES = VIRTUAL_MACHINES.pick(
    "GPUs",
    "CpuArchitectureType",
    "RdmaEnabled",
    "PremiumIO",
    "ConfidentialComputingType",
    "vCPUs",
    "MemoryGB",
)


def usable_zones(records: DataFrame) -> DataFrame:
    """Return each zone where a VM size is offered to a subscription, flagging restricted ones.

    A region without zones has one row, with a null ``zone_name``.
    """
    location = col("location")
    zone = col("zone_name")

    def restriction_applies(restriction: Column) -> Column:
        in_region = exists(
            restriction["values"], lambda region: lower(region) == location
        )
        in_zone = array_contains(restriction["restrictionInfo"]["zones"], zone)
        scope = restriction["type"]
        return in_region & ((scope == "Location") | ((scope == "Zone") & in_zone))

    restrictions = parse_json_objects(col("restrictions"), _RESTRICTION_SCHEMA)
    regions = parse_json_objects(col("locationinfo"), _LOCATION_INFO_SCHEMA)
    size_key = ["run_ts", "subscriptionid", "name"]
    return (
        filter_named_records(filter_resource_records(records, VIRTUAL_MACHINES))
        .withColumn("restrictions", when(col("restrictions") != "[]", restrictions))
        .select(*size_key, "restrictions", inline(regions))
        .filter(location.isNotNull())
        .withColumn("location", lower(location))
        .withColumn("zone_name", explode_outer("zones"))
        .withColumn(
            "reasons", F.filter("restrictions", restriction_applies)["reasonCode"]
        )
        .groupBy(*size_key, "location", "zone_name")
        .agg(
            (count_if(array_size("reasons") > 0) == 0).alias("is_usable"),
            F.min(array_min("reasons")).alias("reason_code"),
        )
    )


def vm_zone_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the zones where each subscription can deploy each VM size, given its restrictions."""
    return usable_zones(spread(read_input(spark, data_dir, SKU_RECORDS), "record_id"))


def with_deployability(matrix: DataFrame, zones: DataFrame) -> DataFrame:
    """Add deployability columns to a price matrix from one subscription's :func:`usable_zones`.

    ``is_deployable`` is null if the catalog has no availability data for the offer.
    ``usable_zones`` is 0 in a region without zones, and ``reason_code`` is the lexicographically
    smallest code among the applicable restrictions.
    """
    regions = zones.groupBy("run_ts", "name", "location").agg(
        some("is_usable").alias("is_deployable"),
        count(when(col("is_usable"), col("zone_name"))).alias("usable_zones"),
        F.min("reason_code").alias("reason_code"),
    )
    availability_df = regions.withColumnsRenamed(
        {"run_ts": "run_timestamp", "location": "region"}
    )
    return (
        matrix.withColumn("region", lower("location"))
        .join(availability_df, ["run_timestamp", "name", "region"], "left")
        .select(*matrix.columns, "is_deployable", "usable_zones", "reason_code")
    )


def deployable_price_matrix(
    spark: SparkSession, data_dir: str, subscription: str = SUBSCRIPTION
) -> DataFrame:
    """Return the price matrix, flagging offers that are restricted for the subscription."""
    records = read_input(spark, data_dir, SKU_RECORDS)
    matrix = archived_matrix(
        records, read_input(spark, data_dir, PRICE_ITEMS), subscription
    )
    zones = usable_zones(records.filter(col("subscriptionid") == subscription))
    return with_deployability(matrix, zones)


def count_features(records: DataFrame) -> DataFrame:
    """Return VM size counts by feature and the maximum vCPUs and memory, per run and region."""
    features = {
        "gpu_sizes": col("gpus") > 0,
        "arm_sizes": col("cpuarchitecturetype") == "Arm64",
        "rdma_sizes": col("rdmaenabled"),
        "premium_sizes": col("premiumio"),
        "confidential_sizes": col("confidentialcomputingtype").isNotNull(),
    }
    limits = {"max_vcpus": col("vcpus"), "max_memory_gb": col("memorygb")}
    vms = get_regional_listings(filter_resource_records(records, VIRTUAL_MACHINES))
    return (
        parse_distinct_capabilities(
            vms, ["run_ts", "location"], lambda df: with_capabilities(df, _FEATURES)
        )
        .withColumns({**features, **limits})
        .groupBy("run_ts", lower("location").alias("location"), "name")
        .agg(*[F.max(name).alias(name) for name in (*features, *limits)])
        .groupBy("run_ts", "location")
        .agg(
            count("*").alias("size_count"),
            *[count_if(name).alias(name) for name in features],
            *[F.max(name).alias(name) for name in limits],
        )
    )


def region_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report regional VM coverage for GPU, Arm, RDMA, premium I/O and confidential computing."""
    return count_features(read_input(spark, data_dir, SKU_RECORDS))
