"""Dedicated host capacity, host break-even and disk selection reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, struct

from ratebook.defaults import SUBSCRIPTION
from ratebook.functions.json_text import parse_json_strings
from ratebook.functions.prices import CONSUMPTION
from ratebook.functions.values import NULL_MARKER
from ratebook.operators.capabilities import (
    parse_distinct_capabilities,
    with_capabilities,
)
from ratebook.operators.catalog import get_regional_listings, filter_resource_records
from ratebook.operators.faults import accepted
from ratebook.operators.joins import Lookup, salted_join
from ratebook.operators.matrix import archived_matrix
from ratebook.operators.projection import explode_variants
from ratebook.operators.rates import normalize_items
from ratebook.schemas.catalog import DISKS, HOSTS, VIRTUAL_MACHINES, Resource
from ratebook.schemas.inputs import PRICE_ITEMS, SKU_RECORDS
from ratebook.sinks.scratch import materialize
from ratebook.sources.inputs import read_input

# Required (capacity in GiB, IOPS) for small, medium and large workloads.
DISK_REQUIREMENTS = ((64, 200), (512, 2_000), (4_096, 15_000))


def compute_host_capacity(records: DataFrame, subscription: str) -> DataFrame:
    """Compute VMs per host for each VM size that fits and shares the host's family and region."""
    join_keys = ["run_ts", "location", "family"]
    candidates = records.filter(
        col("resourcetype").isin(HOSTS.resource_type, VIRTUAL_MACHINES.resource_type)
        & (col("subscriptionid") == subscription)
        & (col("family") != NULL_MARKER)
    )
    group_keys = [*join_keys, "resourcetype"]
    vcpu_fields = HOSTS.pick("vCPUs")
    machines = materialize(
        parse_distinct_capabilities(
            get_regional_listings(candidates),
            group_keys,
            lambda df: with_capabilities(df, vcpu_fields),
        )
        .groupBy(*group_keys, "name")
        .agg(F.max("vcpus").alias("vcpus"))
        .filter("vcpus > 0")
    )

    def select_resource(resource: Resource, prefix: str) -> DataFrame:
        prefixed_columns = [f"name AS {prefix}_name", f"vcpus AS {prefix}_vcpus"]
        return filter_resource_records(machines, resource).selectExpr(
            *join_keys, *prefixed_columns
        )

    return (
        salted_join(
            select_resource(HOSTS, "host"),
            select_resource(VIRTUAL_MACHINES, "vm"),
            join_keys,
        )
        .filter("vm_vcpus <= host_vcpus")
        .selectExpr(
            *join_keys,
            "host_name",
            "vm_name",
            "CAST(host_vcpus DIV vm_vcpus AS int) AS vms_per_host",
            "host_vcpus % vm_vcpus AS spare_vcpus",
        )
    )


def host_packing(
    spark: SparkSession, data_dir: str, subscription: str = SUBSCRIPTION
) -> DataFrame:
    """Report how many VMs of each size fit on each dedicated host in their family, by vCPUs."""
    return compute_host_capacity(read_input(spark, data_dir, SKU_RECORDS), subscription)


def compute_break_even_points(
    records: DataFrame, items: DataFrame, subscription: str
) -> DataFrame:
    """Compute the break-even VM count for the host/VM pairs from :func:`compute_host_capacity`.

    Only pairs where both hourly prices are positive are returned. The host price is its highest
    consumption rate, and the VM price is its Linux on-demand price in the matrix.
    ``break_even_vms`` is the minimum number of VMs that cost at least as much as the host, or null
    if that number exceeds the host's capacity.
    """
    host_rates = accepted(normalize_items(items.filter(col("type") == CONSUMPTION)))
    price_sources = {
        "host": host_rates.select(
            "run_timestamp", "arm_region_name", "arm_sku_name", "unit_price"
        ),
        "vm": archived_matrix(records, items, subscription).select(
            "run_timestamp", "location", "name", "linux_on_demand_cost"
        ),
    }
    pairs = compute_host_capacity(records, subscription).drop("spare_vcpus")
    priced_pairs = pairs
    for prefix, prices in price_sources.items():
        join_keys = ["run_ts", "location", f"{prefix}_name"]
        price_column = f"{prefix}_price"
        max_prices = (
            prices.toDF(*join_keys, price_column)
            .groupBy(*join_keys)
            .agg(F.max(price_column).alias(price_column))
        )
        price_lookup = Lookup(max_prices.filter(col(price_column) > 0))
        priced_pairs = price_lookup.attach(
            priced_pairs, join_keys, spread_by=["host_name", "vm_name"]
        )

    break_even_sql = "host_price DIV vm_price + INT(host_price % vm_price > 0)"
    return priced_pairs.selectExpr(
        *pairs.columns,
        "host_price",
        "vm_price",
        "DOUBLE(host_price) / vms_per_host AS full_host_cost_per_vm",
        f"IF(vms_per_host * vm_price >= host_price, INT({break_even_sql}), NULL) AS break_even_vms",
    )


def host_break_even(
    spark: SparkSession, data_dir: str, subscription: str = SUBSCRIPTION
) -> DataFrame:
    """Report the VM count at which a dedicated host breaks even with on-demand VMs, per size."""
    records, items = (
        read_input(spark, data_dir, table) for table in (SKU_RECORDS, PRICE_ITEMS)
    )
    return compute_break_even_points(records, items, subscription)


def select_smallest_disks(
    records: DataFrame,
    subscription: str,
    requirements: Sequence[tuple[int, int]] = DISK_REQUIREMENTS,
) -> DataFrame:
    """Select the lowest-capacity disk that meets each requirement, per run and region.

    Ties are broken by lowest IOPS, then lowest record ID.
    """
    disks = with_capabilities(
        filter_resource_records(records, DISKS, subscription),
        DISKS.pick("MaxSizeGiB", "MaxIOps"),
    ).withColumnsRenamed({"maxsizegib": "max_size_gib", "maxiops": "max_iops"})
    group_keys = ["run_ts", "location", "need_gib", "need_iops"]
    disk_columns = ["record_id", "name", "size", "max_size_gib", "max_iops"]
    return (
        disks.select(
            "run_ts",
            *disk_columns,
            explode(parse_json_strings(col("locations"))).alias("location"),
        )
        .select(
            "*",
            explode_variants(
                {"need_gib": gib, "need_iops": iops} for gib, iops in requirements
            ),
        )
        .filter(
            "location IS NOT NULL AND max_size_gib >= need_gib AND max_iops >= need_iops"
        )
        .groupBy(*group_keys)
        .agg(
            F.min(
                struct("max_size_gib", "max_iops", "record_id", "name", "size")
            ).alias("disk")
        )
        .select(*group_keys, *[f"disk.{name}" for name in disk_columns])
    )


def disk_selection(
    spark: SparkSession, data_dir: str, subscription: str = SUBSCRIPTION
) -> DataFrame:
    """Report the smallest disk in each region that meets each capacity and IOPS requirement."""
    return select_smallest_disks(read_input(spark, data_dir, SKU_RECORDS), subscription)
