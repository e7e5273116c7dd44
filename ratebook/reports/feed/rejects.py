"""Field-level validation errors for rejected catalog records and price items."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, length, octet_length

from ratebook.functions.values import digest
from ratebook.operators.capabilities import with_capabilities
from ratebook.operators.catalog import filter_resource_records, with_location
from ratebook.operators.faults import explode_faults
from ratebook.operators.joins import lookup_table
from ratebook.operators.projection import explode_variants, with_computed
from ratebook.operators.rates import item_field, normalize_items
from ratebook.operators.sizing import spread
from ratebook.schemas.catalog import RESOURCES, VIRTUAL_MACHINES, Resource
from ratebook.schemas.inputs import PRICE_ITEMS, PRICE_PAGES, SKU_RECORDS
from ratebook.schemas.rates import MAX_LENGTHS
from ratebook.schemas.table import Table
from ratebook.sinks.warehouse import Warehouse
from ratebook.sources.inputs import read_input
from ratebook.sources.pages import page_items

CAPABILITY_REJECTS = Table(
    "capability_rejects",
    {"record_id": "bigint", "field_name": "string", "reason": "string"},
)
LENGTH_REJECTS = Table(
    "length_rejects",
    {
        "item_id": "bigint",
        "column_name": "string",
        "actual_length": "int",
        "max_length": "int",
    },
)


def find_invalid_fields(records: DataFrame) -> DataFrame:
    """Return one row per catalog record and invalid field, using the same validation as the loads.

    Many records share a capability list, so each distinct list is validated once and the few
    invalid ones are joined back to the records.
    """
    join_keys = ["resourcetype", "digest"]
    capabilities_digest = digest(col("capabilities"))

    def find_capability_errors(resource: Resource) -> DataFrame:
        capability_lists = (
            filter_resource_records(records, resource)
            .select("resourcetype", "capabilities")
            .distinct()
        )
        validated = with_capabilities(capability_lists, resource.capabilities)
        return explode_faults(
            validated.withColumn("digest", capabilities_digest), *join_keys
        )

    resource_errors = [
        find_capability_errors(resource)
        for resource in RESOURCES
        if resource.capabilities
    ]
    error_lookup = lookup_table(reduce(DataFrame.union, resource_errors))
    capability_errors = with_computed(records, digest=capabilities_digest).join(
        error_lookup, join_keys
    )
    vms = with_location(filter_resource_records(records, VIRTUAL_MACHINES))
    location_errors = explode_faults(
        vms.withColumnRenamed("location_faults", "faults"), "record_id"
    )
    return capability_errors.select(*CAPABILITY_REJECTS.columns).union(location_errors)


def capability_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the invalid fields and rejection reasons for archived catalog records."""
    errors = find_invalid_fields(read_input(spark, data_dir, SKU_RECORDS))
    return Warehouse(spark, output_dir).replace(CAPABILITY_REJECTS, errors)


def find_length_violations(items: DataFrame) -> DataFrame:
    """Return one row per item and rates column whose length in code points exceeds the limit."""
    fields = {name: item_field(name) for name in MAX_LENGTHS}
    # Prefilter on byte length, which avoids counting code points and rules out nearly all items.
    excess_bytes = [
        octet_length(fields[name]) - limit for name, limit in MAX_LENGTHS.items()
    ]
    unpivoted_lengths = explode_variants(
        {
            "column_name": name,
            "actual_length": length(fields[name]),
            "max_length": limit,
        }
        for name, limit in MAX_LENGTHS.items()
    )
    field_lengths = items.filter(greatest(*excess_bytes) > 0).select(
        "item_id", unpivoted_lengths
    )
    return field_lengths.filter("actual_length > max_length")


def length_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the archived price item fields that are too long for the rates table."""
    violations = find_length_violations(read_input(spark, data_dir, PRICE_ITEMS))
    return Warehouse(spark, output_dir).replace(LENGTH_REJECTS, violations)


def page_item_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the invalid columns and rejection reasons for items in the landed price pages."""
    pages = spread(read_input(spark, data_dir, PRICE_PAGES), "page_id")
    return explode_faults(normalize_items(page_items(pages)), "page_id", "item_index")
