"""Traversals of graphs in which each node has at most one successor.

Both traversals use pointer doubling: each iteration self-joins the links, so a chain of length n
takes about log2(n) iterations and no task holds an entire chain. Each iteration is materialized to
scratch storage, which truncates the plan and avoids recomputation after an executor is lost.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    some,
    struct,
    when,
)

from ratebook.operators.joins import skew_join
from ratebook.sinks.scratch import materialize_and_cleanup, materialize_with_metrics


def resolve_chain_ends(links: DataFrame) -> DataFrame:
    """Follow ``successor`` from every ``node`` to the end of its chain.

    Adds ``chain_end``, the number of ``steps`` to it, and ``ends_at_node``, which is false if the
    chain ends in a dangling reference. All three are null if the chain leads into a cycle.
    """
    return materialize_and_cleanup(_resolve_chain_ends, links)


def _resolve_chain_ends(links: DataFrame) -> DataFrame:
    has_successor = col("successor").isNotNull()
    initial_state = {
        "chain_end": coalesce("successor", "node"),
        "steps": has_successor.cast("bigint"),
        "ends_at_node": when(~has_successor, True),
    }
    is_active = isnull("ends_at_node")
    paths, metrics = materialize_with_metrics(
        links.withColumns(initial_state), going=count_if(is_active)
    )

    # Each iteration resolves at least one path until only those leading into cycles remain.
    prev_active_count = None
    while metrics["going"] not in (0, prev_active_count):
        next_hop = col("onward")
        next_hops = paths.select(
            col("node").alias("chain_end"), struct(*initial_state).alias("onward")
        )
        active = paths.filter(is_active)
        extended = skew_join(
            active, next_hops, ["chain_end"], "left", spread_by=["node"]
        ).select(
            *links.columns,
            coalesce(next_hop["chain_end"], "chain_end"),
            col("steps") + coalesce(next_hop["steps"], lit(0)),
            when(next_hop.isNull(), False).otherwise(next_hop["ends_at_node"]),
        )
        prev_active_count = metrics["going"]
        all_paths = paths.filter(~is_active).union(extended)
        paths, metrics = materialize_with_metrics(all_paths, going=count_if(is_active))

    return paths.withColumns(
        {name: when(~is_active, col(name)) for name in initial_state}
    )


def steps_from_start(links: DataFrame) -> DataFrame:
    """Follow ``successor`` from every ``node`` where ``is_start`` is true.

    Returns each reachable ``node`` with the minimum ``steps`` to it. Traversal stops at cycles.
    """
    return materialize_and_cleanup(_steps_from_start, links)


def _steps_from_start(links: DataFrame) -> DataFrame:
    initial_steps = when(col("is_start"), 0).cast("bigint")
    state = links.select("node", "successor", initial_steps.alias("steps"))

    # Invariant: ``successor`` is ``stride`` hops ahead, and all closer nodes have been reached.
    # Nodes with no such successor are dropped, so later iterations process only long chains.
    is_reached = col("steps").isNotNull()
    has_successor = col("successor").isNotNull()
    stride, frontiers = 1, []
    while True:
        is_new = col("steps") >= stride // 2
        state, metrics = materialize_with_metrics(
            state, has_news=some(is_new), can_go_on=some(is_reached & has_successor)
        )
        frontiers.append(state.filter(is_new).select("node", "steps"))
        if not all(metrics.values()):
            break

        active = state.filter(has_successor)
        second_hops = active.selectExpr("node AS halfway", "successor")
        first_hops = active.withColumnRenamed("successor", "halfway")
        doubled = skew_join(
            first_hops, second_hops, ["halfway"], "left", spread_by=["node"]
        )
        reached_successors = active.filter(is_reached).select(
            col("successor").alias("node"), (col("steps") + stride).alias("steps")
        )
        state = (
            doubled.unionByName(reached_successors, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.max("successor").alias("successor"), F.min("steps").alias("steps"))
        )
        stride *= 2

    return (
        reduce(DataFrame.union, frontiers)
        .groupBy("node")
        .agg(F.min("steps").alias("steps"))
    )
