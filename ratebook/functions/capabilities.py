"""Lookups in a catalog record's capability list."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    sort_array,
    transform,
    when,
    zip_with,
)

from ratebook.functions.json_text import parse_json_objects
from ratebook.functions.values import parse_value, without_null_marker


def capability_entries(text: Column) -> Column:
    """Parse a capability list into ``name``/``value`` structs; null if not a valid JSON array."""
    return parse_json_objects(text, "name string, value string")


def may_contain_capability(text: Column, name: str) -> Column:
    """Pre-filter without parsing: false only if ``name`` cannot occur, literally or escaped."""
    return text.contains(name) | text.contains("\\u")


def find_duplicate_names(entries: Column) -> Column:
    """Return the names that occur in more than one entry, or null if ``entries`` is null."""
    names = entries["name"]
    sorted_names = sort_array(names)
    duplicates = zip_with(
        sorted_names,
        F.slice(sorted_names, 2, array_size(names)),
        lambda name, next_name: when(name == next_name, name),
    )
    has_duplicates = array_size(array_distinct(names)) < array_size(names)
    return when(has_duplicates, array_compact(duplicates)).when(
        entries.isNotNull(), array()
    )


def parse_values(raw_values: Column, data_type: str) -> Column:
    """An array of raw values as the type ``kind``; null where marked missing or unreadable."""
    if data_type == "string":
        return transform(raw_values, without_null_marker)
    return transform(raw_values, lambda text: parse_value(text, data_type))


def get_capability_values(
    entries: Column, name: str, data_type: str = "string"
) -> Column:
    """Return the parsed values of all entries whose name exactly matches ``name``."""
    return parse_values(
        F.filter(entries, lambda entry: entry["name"] == name)["value"], data_type
    )
