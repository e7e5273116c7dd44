"""Small reshaping helpers."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, inline_outer, lit, struct


def record(**fields: object) -> Column:
    """Build a struct from the given fields, wrapping non-Column values as literals."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame from JSON values, avoiding ``createDataFrame``'s Python tasks."""
    parsed = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed JSON, evaluating each only once.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. Passing the columns through a single-row generator blocks this predicate pushdown.
    """
    packed = df.withColumn("_computed", array(record(**columns)))
    return packed.select("*", inline_outer("_computed")).drop("_computed")


def explode_variants(variants: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that emits one row per variant, with its keys as columns."""
    return inline(array(*[record(**variant) for variant in variants]))
