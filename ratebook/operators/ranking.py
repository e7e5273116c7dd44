"""Ranks and running aggregates within groups of any size.

A window function processes each group in a single task. These operators range-partition the rows
instead, and seed each partition with the aggregate of the preceding partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from ratebook.operators.joins import Lookup, lookup_table
from ratebook.operators.sizing import MAX_ROWS_PER_TASK, has_skewed_group
from ratebook.sinks.scratch import materialize

Aggregate = Callable[[str], Column]

# The low bits of ``place`` hold the row index within a partition; the high bits, the partition id.
_SORT_ID_BITS = 33


def aggregate_preceding(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    agg_func: Aggregate,
    value_col: str,
    *,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Add ``before``, the aggregate of ``value_col`` over the preceding rows in each group.

    ``agg_func`` must be able to merge its own partial results, as sum, min and max can. Uses a
    plain window if all groups are small.
    """
    if not has_skewed_group(df, group_cols, task_rows):
        return df.withColumn(
            "before",
            agg_func(value_col).over(_preceding_rows_window(group_cols, order_cols)),
        )
    return aggregate_by_ranges(df, group_cols, order_cols, agg_func, value_col)


def with_global_order(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort rows globally and add ``place``, an increasing but non-consecutive id.

    The ids are nondeterministic, so materialize the result before using them.
    """
    # Using the input partition id as the last range key lets a hot key span multiple tasks.
    with_origin = df.withColumn("_origin", spark_partition_id())
    ordered = with_origin.repartitionByRange(*keys, "_origin").sortWithinPartitions(
        *keys
    )
    return ordered.select(*df.columns, monotonically_increasing_id().alias("place"))


def rank_sorted_rows(
    sorted_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Rank the materialized output of :func:`with_global_order`, as in :func:`with_rank`."""
    # Struct join keys are null-safe: null fields compare equal.
    group_key = struct(*group_cols).alias("_group")
    tie_key = struct(*group_cols, *order_cols).alias("_tie")
    first_id = F.min("place").alias("_first")
    row_count = count("*").alias("_size")
    ties = Lookup(
        sorted_df.groupBy(*group_cols, *order_cols)
        .agg(first_id, row_count)
        .filter("_size > 1")
        .select(tie_key, "_first")
    )

    preceding_count = coalesce(
        F.sum("_size").over(_preceding_rows_window(group_cols, ["_range"])), lit(0)
    )
    offsets = Lookup(
        sorted_df.groupBy(
            *group_cols, shiftright("place", _SORT_ID_BITS).alias("_range")
        )
        .agg(first_id, row_count)
        .select(
            group_key, "_range", (preceding_count + 1 - col("_first")).alias("_offset")
        )
    )
    first_tied_id = coalesce("_first", "place")
    with_ties = ties.attach(
        sorted_df.select("*", group_key, tie_key), ["_tie"], "left", spread_by=["place"]
    )
    with_range = with_ties.withColumn(
        "_range", shiftright(first_tied_id, _SORT_ID_BITS)
    )
    return offsets.attach(with_range, ["_group", "_range"], spread_by=["place"]).select(
        *sorted_df.drop("place").columns,
        (first_tied_id + col("_offset")).alias(output_col),
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's rank within its group, like SQL ``RANK``. Nulls tie and sort first."""
    return rank_sorted_rows(
        materialize(with_global_order(df, [*group_cols, *order_cols])),
        group_cols,
        order_cols,
        output_col,
    )


def with_position(
    df: DataFrame, group_cols: Sequence[str], id_col: str, chunk_size: int
) -> DataFrame:
    """Add a zero-based ``position`` within each group, ordered by a unique integer column.

    The result is partitioned by group and ``chunk``, a range of ``chunk_size`` positions. Chunk
    boundaries are computed from the ids alone: ids with the same high bits form a block no larger
    than a chunk, so each block contains at most one boundary.
    """
    block_cols = [*group_cols, "_block"]
    with_block = df.withColumn(
        "_block", shiftright(id_col, chunk_size.bit_length() - 1)
    )
    block_sizes = with_block.groupBy(*block_cols).count()
    offsets = lookup_table(
        aggregate_preceding(block_sizes, group_cols, ["_block"], F.sum, "count")
    )

    def row_index(*partition_cols: str) -> Column:
        return (
            row_number().over(Window.partitionBy(*partition_cols).orderBy(id_col)) - 1
        )

    boundaries = lookup_table(
        with_block.select(*block_cols, id_col)
        .join(offsets, block_cols)
        .withColumn("position", coalesce("before", lit(0)) + row_index(*block_cols))
        .groupBy(*block_cols)
        .agg(
            expr(f"max(position DIV {chunk_size}) AS _last_chunk"),
            expr(f"min({id_col}) FILTER (WHERE position % {chunk_size} = 0) AS _cut"),
        )
    )
    before_boundary = when(col(id_col) < col("_cut"), 1).otherwise(0)
    return (
        with_block.join(boundaries, block_cols)
        .select(*df.columns, (col("_last_chunk") - before_boundary).alias("chunk"))
        .withColumn(
            "position", col("chunk") * chunk_size + row_index(*group_cols, "chunk")
        )
    )


def _preceding_rows_window(
    group_cols: Sequence[str], order_cols: Sequence[str | Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def aggregate_by_ranges(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    agg_func: Aggregate,
    value_col: str,
) -> DataFrame:
    """Compute :func:`aggregate_preceding` by range partitioning, for groups known to be large."""
    # Range boundaries come from random sampling, so materialize the rows before reusing them.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    prefix_aggregates = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(agg_func(value_col).alias(value_col))
        .withColumn(
            value_col,
            agg_func(value_col).over(_preceding_rows_window(group_cols, ["_range"])),
        )
        .filter(col(value_col).isNotNull())
    )
    prefix_first_window = _preceding_rows_window(
        [*group_cols, "_range"], ["_is_row", *order_cols]
    )
    return (
        partitioned.withColumn("_is_row", lit(True))
        .unionByName(
            prefix_aggregates.withColumn("_is_row", lit(False)),
            allowMissingColumns=True,
        )
        .withColumn("before", agg_func(value_col).over(prefix_first_window))
        .filter("_is_row")
        .drop("_range", "_is_row")
    )
