"""Backfill typed tables and price matrices for every run in the archive.

Each job creates its table if needed, overwrites only the runs present in the archive, and returns
the published rows. Jobs are atomic: nothing changes on failure. Invalid rows are quarantined with
their validation errors, or fail the job when ``strict`` is set.
"""

from pyspark.sql import DataFrame, SparkSession

from ratebook.defaults import SUBSCRIPTION
from ratebook.operators.catalog import normalize_records, filter_resource_records
from ratebook.operators.matrix import archived_matrix
from ratebook.operators.rates import normalize_items
from ratebook.operators.sizing import spread
from ratebook.plans.reloading import clear_archived_runs
from ratebook.schemas import catalog
from ratebook.schemas.inputs import PRICE_ITEMS, SKU_RECORDS
from ratebook.schemas.matrix import VM_PRICING
from ratebook.schemas.rates import RATES_FROM_ARCHIVE
from ratebook.schemas.table import Table
from ratebook.sinks.warehouse import Warehouse
from ratebook.sources.inputs import read_input


def _reload_runs(
    warehouse: Warehouse,
    table: Table,
    archive: DataFrame,
    normalized_df: DataFrame,
    strict: bool,
) -> DataFrame:
    with warehouse.update() as edition:
        clear_archived_runs(edition, table, archive)
        edition.load(table, normalized_df, strict)
    return edition.read(table).drop("id")


def _load_resource(
    resource: catalog.Resource,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    subscription: str,
    strict: bool,
) -> DataFrame:
    records = read_input(spark, data_dir, SKU_RECORDS)
    filtered_df = spread(
        filter_resource_records(records, resource, subscription), "record_id"
    )
    normalized_df = normalize_records(filtered_df, resource)
    table = resource.table(catalog.ARCHIVE_LINEAGE_COLUMNS)
    return _reload_runs(
        Warehouse(spark, output_dir), table, records, normalized_df, strict
    )


def load_virtual_machines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: str = SUBSCRIPTION,
    strict: bool = False,
) -> DataFrame:
    """Load the VM catalog, with one region and 38 typed capabilities per record."""
    return _load_resource(
        catalog.VIRTUAL_MACHINES, spark, data_dir, output_dir, subscription, strict
    )


def load_disks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: str = SUBSCRIPTION,
    strict: bool = False,
) -> DataFrame:
    """Load the disk catalog, with 31 size, IOPS, bandwidth and burst capabilities."""
    return _load_resource(
        catalog.DISKS, spark, data_dir, output_dir, subscription, strict
    )


def load_hosts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: str = SUBSCRIPTION,
    strict: bool = False,
) -> DataFrame:
    """Load the dedicated-host catalog, with cores, vCPUs and placement support."""
    return _load_resource(
        catalog.HOSTS, spark, data_dir, output_dir, subscription, strict
    )


def load_availability_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: str = SUBSCRIPTION,
    strict: bool = False,
) -> DataFrame:
    """Load the availability-set catalog, with the maximum fault domain count."""
    return _load_resource(
        catalog.AVAILABILITY_SETS, spark, data_dir, output_dir, subscription, strict
    )


def load_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: str = SUBSCRIPTION,
    strict: bool = False,
) -> DataFrame:
    """Load the disk-snapshot catalog, whose capabilities remain strings and are never rejected."""
    return _load_resource(
        catalog.SNAPSHOTS, spark, data_dir, output_dir, subscription, strict
    )


def normalize_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the archived price items of every service into the typed rates table."""
    items = read_input(spark, data_dir, PRICE_ITEMS)
    normalized_df = normalize_items(spread(items, "item_id"))
    return _reload_runs(
        Warehouse(spark, output_dir), RATES_FROM_ARCHIVE, items, normalized_df, strict
    )


def vm_price_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: str = SUBSCRIPTION,
) -> DataFrame:
    """Build hourly prices per VM size and region for two OS types and six purchase models."""
    records = read_input(spark, data_dir, SKU_RECORDS)
    items = read_input(spark, data_dir, PRICE_ITEMS)
    with Warehouse(spark, output_dir).update() as edition:
        clear_archived_runs(edition, VM_PRICING, records, items)
        edition.append(VM_PRICING, archived_matrix(records, items, subscription))
    return edition.read(VM_PRICING)
