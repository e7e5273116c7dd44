"""Filter catalog records and normalize them into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when

from ratebook.functions.json_text import only_string
from ratebook.functions.values import NULL_MARKER, without_null_marker
from ratebook.operators.capabilities import with_capabilities
from ratebook.operators.faults import fault_sql, concat_faults
from ratebook.operators.projection import with_computed
from ratebook.schemas.catalog import Resource
from ratebook.schemas.inputs import RECORD_FIELDS

# Matches a region list that is the null marker or an empty JSON array.
_NO_LOCATIONS = rf"\A({NULL_MARKER}|\s*\[\s*\]\s*)\z"


def filter_resource_records(
    records: DataFrame, resource: Resource, subscription: str | None = None
) -> DataFrame:
    """Filter records by resource type and, optionally, by subscription."""
    resource_records = records.filter(col("resourcetype") == resource.resource_type)
    if subscription is None:
        return resource_records
    return resource_records.filter(col("subscriptionid") == subscription)


def filter_named_records(records: DataFrame) -> DataFrame:
    """The records whose name is neither null nor marked missing."""
    return records.filter(col("name") != NULL_MARKER)


def with_location(records: DataFrame) -> DataFrame:
    """Extract each record's single region into ``location`` and add ``location_faults``.

    An empty or missing list is valid. Multiple regions or a non-string value are a fault.
    """
    not_single = f"location IS NULL AND locations NOT RLIKE r'{_NO_LOCATIONS}'"
    parsed = with_computed(records, location=only_string(col("locations")))
    return parsed.withColumn(
        "location_faults", expr(fault_sql("locations", not_single=not_single))
    )


def get_regional_listings(records: DataFrame) -> DataFrame:
    """Return named records that list exactly one region, with that region as ``location``."""
    return (
        with_location(filter_named_records(records))
        .filter("location IS NOT NULL")
        .drop("location_faults")
    )


def normalize_records(records: DataFrame, resource: Resource) -> DataFrame:
    """Convert each batch or streaming record to a typed row, without a shuffle.

    Returns the columns of the resource's table, with ``run_ts`` renamed to ``run_timestamp``.
    ``faults`` lists validation errors that prevent loading, and ``source`` holds the raw input.
    Other columns of ``records`` pass through.
    """
    columns = {name: _clean_text(name) for name in RECORD_FIELDS}
    fault_cols = []

    if resource.single_location:
        records = with_location(records)
        columns["locations"] = col("location")
        fault_cols.append("location_faults")

    if resource.capabilities:
        records = with_capabilities(records, resource.capabilities)
        fault_cols.append("faults")

    columns.update(faults=concat_faults(fault_cols), source=struct(*RECORD_FIELDS))
    rename_map = {"run_ts": "run_timestamp", **resource.renamed}
    cleaned = records.withColumns(columns).drop("location", "location_faults")
    return cleaned.withColumnsRenamed(rename_map)


def _clean_text(name: str) -> Column:
    text = col(name)
    if name == "locationinfo":
        return text
    if name == "restrictions":
        return when(text != "[]", text)
    return without_null_marker(text)
