"""Schema drift between landed documents and the fixed schemas used to read them.

Loads silently drop unknown keys and read missing keys as null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    explode,
    json_object_keys,
    lit,
)

from ratebook.functions.json_text import parse_json_strict
from ratebook.operators.projection import explode_variants
from ratebook.operators.sizing import spread
from ratebook.schemas.inputs import ITEM_KEYS, PRICE_PAGES, RECORD_KEYS, SKU_EXPORTS
from ratebook.sources.inputs import read_input

# Keys present only on some price item types.
_OPTIONAL_KEYS = ("reservationTerm", "savingsPlan")


def detect_schema_drift(exports: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each feed's keys that are ``unknown`` to its schema or ``missing`` from some entries.

    An entry is a record or item that holds a JSON object. ``example_id`` identifies an affected
    export or page. Keys specific to reservations or savings plans are never reported as missing.
    """
    body = col("body")
    records = parse_json_strict(body, "array<string>")
    items = parse_json_strict(body, "struct<Items array<string>>")["Items"]
    catalog_drift = _detect_feed_drift(
        "catalog", exports, "export_id", records, RECORD_KEYS
    )
    return catalog_drift.union(
        _detect_feed_drift(
            "prices", pages, "page_id", items, [*ITEM_KEYS, "savingsPlan"]
        )
    )


def _detect_feed_drift(
    feed: str,
    documents: DataFrame,
    id_column: str,
    entries: Column,
    known_keys: Sequence[str],
) -> DataFrame:
    # Nearly all entries share a few key lists, so aggregate by key list before comparing.
    key_list_counts = (
        documents.select(id_column, explode(entries).alias("entry"))
        .groupBy(json_object_keys("entry").alias("keys"))
        .agg(count("*").alias("entry_count"), F.min(id_column).alias("example_id"))
    )
    schema_keys = lit(list(known_keys))
    required_keys = lit([key for key in known_keys if key not in _OPTIONAL_KEYS])
    differences = [
        {"drift_kind": "unknown", "drifted": array_except("keys", schema_keys)},
        {"drift_kind": "missing", "drifted": array_except(required_keys, "keys")},
    ]
    return (
        key_list_counts.select("*", explode_variants(differences))
        .withColumn("key_name", explode("drifted"))
        .groupBy(lit(feed).alias("feed"), "key_name", "drift_kind")
        .agg(
            F.sum("entry_count").alias("entry_count"),
            F.min("example_id").alias("example_id"),
        )
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown and missing keys in landed documents, which loads silently ignore."""
    exports = spread(read_input(spark, data_dir, SKU_EXPORTS), "export_id")
    return detect_schema_drift(
        exports, spread(read_input(spark, data_dir, PRICE_PAGES), "page_id")
    )
