"""Input table definitions for the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.schemas.table import Table
from ratebook.sources.inputs import resolve_input_location, read_input

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "bigint", "toxic": "bigint"})
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)

# Inputs up to this size yield only one or two tasks, but hold enough text to keep many cores busy.
_SMALL_INPUT_BYTES = 16 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use all cores."""
    docs = read_input(spark, data_dir, DOCUMENTS)
    _, n_bytes, _ = resolve_input_location(spark, data_dir, DOCUMENTS).fingerprint()
    n_partitions = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(n_partitions, "doc_id")
        if n_bytes <= _SMALL_INPUT_BYTES
        else docs
    )
