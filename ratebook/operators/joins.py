"""Broadcast and salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from ratebook.operators.projection import create_literal_df
from ratebook.sinks.scratch import materialize_with_metrics

# Maximum in-memory size of a broadcast table, in bytes.
BROADCAST_BYTES = 32 << 20
# Only the N most frequent keys are salted; any other key has less than 1/N of the rows.
_MAX_HOT_KEYS = 20_000
_MAX_SLICES = 20_000


class Lookup:
    """A lookup table with few rows per join key, materialized once with a size estimate."""

    def __init__(self, df: DataFrame, max_bytes: int | None = None):
        row_bytes = sum(
            8 + coalesce(_content_bytes(field), lit(0)) for field in df.schema
        )
        self.rows, metrics = materialize_with_metrics(df, size=F.sum(row_bytes))
        self.is_small = (metrics["size"] or 0) <= (
            BROADCAST_BYTES if max_bytes is None else max_bytes
        )

    def attach(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        *,
        spread_by: Sequence[str],
    ) -> DataFrame:
        """Join ``df`` to the lookup, broadcasting it if small or else using :func:`skew_join`."""
        if self.is_small:
            return df.join(broadcast(self.rows), list(keys), how)
        return skew_join(df, self.rows, keys, how, spread_by=spread_by)


def lookup_table(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it is small. For joins without hot keys."""
    lookup = Lookup(df, max_bytes)
    return broadcast(lookup.rows) if lookup.is_small else lookup.rows


def skew_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    counts: DataFrame | None = None,
    slice_rows: int = 2_000,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a table with few rows per join key.

    Hot keys are salted by a hash of ``spread_by`` into buckets of about ``slice_rows`` rows, and
    the matching ``table`` rows are replicated per bucket. ``how`` must be ``inner`` or a left join.
    Pass precomputed ``counts`` (the keys and their ``count`` in ``df``) to avoid an extra scan.
    """
    counts = df.groupBy(*keys).count() if counts is None else counts
    # Cast to the same types, since equal keys of different types hash differently.
    key_hash = xxhash64(
        *[col(name).cast(dtype) for name, dtype in df.select(*keys).dtypes]
    )
    num_buckets = least(ceil(col("count") / slice_rows), lit(_MAX_SLICES))
    buckets_by_key = dict(
        counts.filter(col("count") > slice_rows)
        .select(key_hash, num_buckets.alias("slices"))
        .orderBy(desc("slices"))
        .take(_MAX_HOT_KEYS)
    )
    if not buckets_by_key:
        return df.join(table, list(keys), how)
    hot_key_rows = [
        {"_key": key, "_slices": count} for key, count in buckets_by_key.items()
    ]
    hot_keys = create_literal_df(
        df.sparkSession, hot_key_rows, "_key long, _slices long"
    )

    def with_bucket_count(side: DataFrame) -> DataFrame:
        is_hot = key_hash == col("_key")
        return (
            side.join(broadcast(hot_keys), is_hot, "left")
            .fillna(1, ["_slices"])
            .drop("_key")
        )

    salt = pmod(xxhash64(*spread_by), col("_slices"))
    all_salts = explode(sequence(lit(0), col("_slices") - 1))
    salted = with_bucket_count(df).withColumn("_slices", salt)
    replicated = with_bucket_count(table).withColumn("_slices", all_salts)
    return salted.join(replicated, [*keys, "_slices"], how).drop("_slices")


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], slice_rows: int = 2_000
) -> DataFrame:
    """Inner join on ``keys``, salting hot keys on both sides.

    Spark's built-in skew handling uses input size, so it misses keys with few rows but high
    fan-out. Each side of a hot key is split into buckets of about ``slice_rows`` rows, and every
    pair of left and right buckets gets its own join key. Salts are derived from row content, so
    they are deterministic across task retries; rows should be distinct.
    """
    tagged_keys = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    hot_keys = lookup_table(
        tagged_keys.groupBy(*keys)
        .agg(
            ceil(count_if("is_left") / slice_rows).alias("_left"),
            ceil(count_if(~col("is_left")) / slice_rows).alias("_right"),
        )
        .filter(greatest("_left", "_right") > 1)
    )

    def add_salts(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        return (
            df.join(hot_keys, list(keys), "left")
            .fillna(1, [salt_col, other_salt_col])
            .filter(col(other_salt_col) > 0)
            .withColumn(salt_col, pmod(xxhash64(*df.columns), col(salt_col)))
            .withColumn(
                other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
            )
        )

    salts = ["_left", "_right"]
    joined = add_salts(left, "_left", "_right").join(
        add_salts(right, "_right", "_left"), [*keys, *salts]
    )
    return joined.drop(*salts)


def _content_bytes(field: StructField) -> Column:
    match field.dataType:
        case StringType() | BinaryType():
            return octet_length(field.name)
        case ArrayType() | MapType() | StructType():
            return octet_length(col(field.name).cast("string"))
        case _:
            return lit(0)
