"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The edge count never
increases, and the number of steps is logarithmic in component size. Adjacency lists are never
collected: minima are computed by aggregation, and joins are salted for high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from ratebook.operators.joins import skew_join
from ratebook.sinks.scratch import materialize, materialize_with_metrics


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``.

    A component is identified by its smallest node id. That node is omitted from the result.
    """
    endpoint_cols = links.columns
    high = col("high")
    low = col("low")
    parent = col("parent")
    edges = links.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    use_large_star = False
    while True:
        edges = materialize(edges.filter(high != low).distinct())
        nodes, metrics = materialize_with_metrics(
            edges.select(high.alias("node"), low)
            .union(edges.select(low, lit(None)))
            .groupBy("node")
            .agg(
                F.min(low).alias("parent"),
                count(low).alias("as_high"),
                count_if(low.isNull()).alias("as_low"),
            )
            .filter(parent.isNotNull()),
            forks=count_if(col("as_high") > 1),
            chains=count_if(col("as_low") > 0),
        )
        if not metrics["forks"] and not metrics["chains"]:
            return edges.toDF("node", "component")

        use_large_star = bool(metrics["chains"]) and not (
            use_large_star and metrics["forks"]
        )
        if use_large_star:
            new_edges = _with_parent(edges, nodes, "low").select(
                high, coalesce(parent, low)
            )
        else:
            child = when(low == parent, high).otherwise(low)
            new_edges = _with_parent(edges, nodes, "high").select(child, parent)
        edges = new_edges.toDF("high", "low")


def _with_parent(edges: DataFrame, nodes: DataFrame, endpoint: str) -> DataFrame:
    """Add the endpoint's smallest neighbour as ``parent``, if it is smaller than the endpoint."""
    parents = nodes.select(
        col("node").alias(endpoint), "parent", col(f"as_{endpoint}").alias("count")
    )
    return skew_join(
        edges, parents, [endpoint], "left", spread_by=["high", "low"], counts=parents
    )
