"""Partitioned writes that avoid sorting rows by the partition columns.

By default, Spark keeps one output file open at a time, so each task first sorts its rows by
partition. The feeds decompress to many times their on-disk size, so that sort takes gigabytes.
With concurrent writers, a task keeps one file open per partition and streams rows directly to it.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from threading import Lock

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# A task that reaches this many open writers falls back to sorting its remaining rows and may spill.
_MAX_CONCURRENT_WRITERS = 16
# Each open Parquet file buffers one row group in memory.
_ROW_GROUP_BYTES = 32 << 20

_lock = Lock()
# One session entry per active write that relies on the concurrent writers setting.
_active_write_sessions: list[JavaObject] = []


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    is_sorted: bool = False,
    **options: object,
) -> None:
    """Write a DataFrame to a new path, partitioned by the given columns, if any.

    Set ``is_sorted`` if the rows are already sorted by those columns. The write then needs only one
    open file and preserves row order. ``options`` are passed to the file writer.
    """
    writer = df.write.partitionBy(*partition_by)
    use_concurrent_writers = bool(partition_by) and not is_sorted
    if use_concurrent_writers:
        writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES)
    with (
        _allow_concurrent_writers(df.sparkSession)
        if use_concurrent_writers
        else nullcontext()
    ):
        writer.save(path, file_format, **options)


@contextmanager
def _allow_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers, unless the session already sets its own limit.

    The limit is session-scoped, and Spark reads it during both planning and execution. It is
    therefore reference-counted: when writes overlap, only the last one to finish unsets it.
    """
    session = spark._jsparkSession
    with _lock:
        owns_conf = (
            session in _active_write_sessions
            or spark.conf.get(_MAX_WRITERS_CONF_KEY, None) is None
        )
        if owns_conf:
            spark.conf.set(_MAX_WRITERS_CONF_KEY, _MAX_CONCURRENT_WRITERS)
            _active_write_sessions.append(session)
    try:
        yield
    finally:
        if owns_conf:
            with _lock:
                _active_write_sessions.remove(session)
                if session not in _active_write_sessions:
                    spark.conf.unset(_MAX_WRITERS_CONF_KEY)
