"""Size and skew checks to run before collecting, grouping or repartitioning rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Maximum number of rows from one group that a single task should sort.
MAX_ROWS_PER_TASK = 1_000_000
# Groups this small are not worth the overhead of splitting.
_MIN_SKEW_ROWS = 50_000
# Maximum fan-out per input partition, to avoid writing many small files on a large cluster.
_MAX_SPREAD = 16


def get_max_group_size(df: DataFrame, group_cols: Sequence[str]) -> int:
    """Return the row count of the largest group, or 0 for empty input."""
    return df.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0


def has_skewed_group(
    df: DataFrame, group_cols: Sequence[str], task_rows: int = MAX_ROWS_PER_TASK
) -> bool:
    """Return whether any group is too large for one task or would cause a straggler."""
    largest, total = (
        df.groupBy(*group_cols).count().agg(F.max("count"), F.sum("count")).first()
    )
    if not total:
        return False
    rows_per_core = total / df.sparkSession.sparkContext.defaultParallelism
    return largest > min(task_rows, max(rows_per_core, _MIN_SKEW_ROWS))


def collect_bounded(df: DataFrame, limit: int) -> list[Row]:
    """Collect a small DataFrame, raising an error rather than truncating above ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} rows of {', '.join(df.columns)}")
    return rows


def get_shuffle_partition_count(df: DataFrame) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core."""
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def spread(scan_df: DataFrame, unique_id_col: str) -> DataFrame:
    """Repartition a scan if it has too few partitions to use the available cores.

    Spark splits files by on-disk size, and the feeds compress up to 50x, so a small file can be
    expensive to process. Large inputs are returned unchanged, without a shuffle.
    """
    partitions = scan_df.rdd.getNumPartitions()
    target = min(
        scan_df.sparkSession.sparkContext.defaultParallelism, partitions * _MAX_SPREAD
    )
    return (
        scan_df.repartition(target, unique_id_col)
        if target >= 2 * partitions > 0
        else scan_df
    )
