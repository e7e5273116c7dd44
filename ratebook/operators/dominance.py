"""Find the best candidate that matches or exceeds each hardware shape in every resource.

Comparing all shapes with all candidates takes quadratic time. Instead, vCPU and GPU counts are
ranked in descending order, and each prefix "rank <= r" is decomposed into Fenwick tree blocks.
Candidates are indexed under the blocks that contain them, and each shape queries the blocks that
cover its prefix. Within a block only memory remains to be compared, which is done with a running
minimum. Each row is replicated at most log(vCPU counts) * log(GPU counts) times.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    shiftleft,
    shiftright,
    when,
)

from ratebook.operators.joins import lookup_table
from ratebook.operators.offers import SHAPE_COLUMNS
from ratebook.operators.projection import explode_variants
from ratebook.operators.ranking import aggregate_preceding, with_rank
from ratebook.operators.sizing import MAX_ROWS_PER_TASK
from ratebook.schemas.table import DECIMAL
from ratebook.sinks.scratch import materialize

_RANKED_COLUMNS = ("vcpus", "gpus")


def find_best_dominating_candidate(
    shapes: DataFrame, group_cols: Sequence[str], task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Find the minimum ``candidate`` among same-group shapes that dominate each query shape.

    ``shapes`` has one row per group and shape, with ``candidate`` (any orderable value, or null if
    there is none) and ``is_wanted``, which marks query shapes. Returns one row per query shape,
    with ``best`` set to null if no candidate is large enough. A shape dominates itself.
    """
    shapes = materialize(shapes)
    ranks = lookup_table(_rank_descending(shapes))
    rank_counts = dict(ranks.groupBy("axis").count().collect())

    candidates = shapes.filter(col("candidate").isNotNull()).withColumn(
        "is_wanted", lit(False)
    )
    queries = shapes.filter("is_wanted").withColumn("candidate", lit(None))
    df = candidates.unionByName(queries)
    for axis in _RANKED_COLUMNS:
        axis_ranks = ranks.filter(col("axis") == axis).selectExpr(
            f"-level AS {axis}", "rank"
        )
        blocks = _fenwick_blocks(
            col("rank"), col("is_wanted"), rank_counts.get(axis, 1)
        )
        df = df.join(axis_ranks, axis).withColumn(f"{axis}_block", explode(blocks))
        df = df.filter(col(f"{axis}_block").isNotNull()).drop("rank")

    block_cols = [*group_cols, *[f"{axis}_block" for axis in _RANKED_COLUMNS]]
    order_cols = [desc("instance_memory"), "is_wanted", *_RANKED_COLUMNS]
    running_min = aggregate_preceding(
        df, block_cols, order_cols, F.min, "candidate", task_rows=task_rows
    )
    return (
        running_min.filter("is_wanted")
        .groupBy(*group_cols, *SHAPE_COLUMNS)
        .agg(F.min("before").alias("best"))
    )


def _rank_descending(shapes: DataFrame) -> DataFrame:
    levels = explode_variants(
        {"axis": axis, "level": -col(axis).cast(DECIMAL)} for axis in _RANKED_COLUMNS
    )
    return with_rank(shapes.select(levels).distinct(), ["axis"], ["level"], "rank")


def _fenwick_blocks(rank: Column, is_query: Column, rank_count: int) -> Column:
    """Return the blocks covering ranks 1 to ``rank`` for a query, else those containing ``rank``.

    A block's id is its last rank, and its width is the value of that id's lowest set bit.
    """
    blocks = []
    for bit in range(rank_count.bit_length()):
        rounded_down = shiftright(rank, bit)
        rounded_up = shiftright(rank - 1, bit) + 1
        block_index = when(is_query, rounded_down).otherwise(rounded_up)
        last_rank = shiftleft(block_index, bit)
        blocks.append(
            when((block_index % 2 == 1) & (last_rank <= rank_count), last_rank)
        )
    return array(*blocks)
