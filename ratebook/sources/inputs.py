"""Readers for a data folder's input tables. Each is a file or a folder, in one of three formats:

- ``<name>.parquet``;
- ``<name>.jsonl``, with one JSON object per row, where a document's ``body`` may be a string or
  nested JSON;
- ``<name>.json``, for exports and pages only: the raw :mod:`~ratebook.sources.documents`.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ratebook.schemas.matrix import HISTORY
from ratebook.schemas.table import Table
from ratebook.sinks.files import Location
from ratebook.sinks.warehouse import Warehouse
from ratebook.sources.documents import FILE_SCHEMA, to_landing_schema

_READ_OPTIONS = {
    "parquet": {"format": "parquet"},
    "jsonl": {"format": "json", "mode": "FAILFAST"},
    "json": {"format": "text", "wholetext": True, "recursiveFileLookup": True},
}


def resolve_input_location(
    spark: SparkSession, data_dir: str, table: Table
) -> Location:
    """Return the table's location, defaulting to its Parquet path if it does not exist."""
    suffixes = [
        suffix
        for suffix in _READ_OPTIONS
        if suffix != "json" or "body" in table.columns
    ]
    candidates = [
        Location(spark, f"{data_dir}/{table.name}.{suffix}") for suffix in suffixes
    ]
    existing = [location for location in candidates if location.exists()]
    if len(existing) > 1:
        raise ValueError(f"{data_dir} holds {table.name} in more than one form")
    return (existing or candidates)[0]


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table with its fixed schema, from files or a warehouse's latest edition."""
    edition = Warehouse(spark, data_dir).current()
    if table.name in edition.table_names:
        return edition.read(table)
    path = _require_input_path(spark, data_dir, table)
    return _load(spark.read, path, path.rpartition(".")[2], table)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the price history from a data folder or a warehouse."""
    return read_input(spark, data_dir, HISTORY)


def stream_input(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its fixed schema."""
    # By default the source stops tracking, and ignores, files a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a plain path to be a directory; a glob also matches a single file.
    stem, _, suffix = _require_input_path(spark, data_dir, table).rpartition(".")
    return _load(reader, f"{stem}.{{{suffix}}}", suffix, table)


def _require_input_path(spark: SparkSession, data_dir: str, table: Table) -> str:
    location = resolve_input_location(spark, data_dir, table)
    if not location.exists():
        raise FileNotFoundError(f"{data_dir} has no files of {table.name}")
    return str(location)


def _load(
    reader: DataFrameReader | DataStreamReader, path: str, suffix: str, table: Table
) -> DataFrame:
    if suffix == "json":
        return to_landing_schema(
            reader.schema(FILE_SCHEMA).load(path, **_READ_OPTIONS[suffix]), table
        )
    return reader.schema(table.schema).load(path, **_READ_OPTIONS[suffix])
