"""Find connected components of the set similarity graph without enumerating all pairs in a group.

Sets are bucketed by their parity sketch keys. Each key has a *hub*, the set most likely to be
similar to the others, and the sets that share a hub form a *candidate group*. Every similar pair
falls in at least one candidate group. Each set is first compared only with its hubs, which connects
a cluster of near duplicates in linear work. Pairs that remain in different components are compared
next; a pair is pruned only if a bound proves that it cannot be similar.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    bit_count,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    struct,
    when,
    zip_with,
)

from ratebook.llm.jaccard.shared_keys import count_shared_keys
from ratebook.llm.jaccard.sketch import Sketches, TokenSets
from ratebook.llm.words import iter_chunks
from ratebook.operators.components import connected_components
from ratebook.operators.joins import salted_join, skew_join
from ratebook.sinks.scratch import materialize, materialize_with_metrics

_CANDIDATE_GROUP_KEY = ["hub", "band"]
_SKETCHES_SCHEMA = (
    "doc_id long, size long, band long, bits array<long>, keys array<long>, spare long"
)
# Number of sets on each side of a tile when a large candidate group is joined in tiles.
_TILE_SETS = 256


def similar_set_components(
    sets: DataFrame, n_tokens: int, min_percent: int
) -> DataFrame:
    """Return the :func:`connected_components` of the similarity graph over ``sets``.

    ``sets`` should be materialized and have the columns ``doc_id`` and ``tokens``.
    """
    sketches = materialize(_build_candidate_sketches(sets, n_tokens, min_percent))
    members = materialize(
        _build_candidate_groups(sketches)
        .join(sketches, ["doc_id", "band"])
        .select(*_CANDIDATE_GROUP_KEY, "doc_id", "size", "reach", "bits")
    )
    components = connected_components(
        _verify_pairs(_hub_pairs(members), sets, min_percent)
    )
    extra_edges = _verify_pairs(
        _cross_component_pairs(members, components), sets, min_percent
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(components.union(extra_edges))
    )


def _build_candidate_sketches(
    sets: DataFrame, n_tokens: int, min_percent: int
) -> DataFrame:
    """Sketch the sets that share enough tokens to have a match; ``reach`` bounds the match's size."""

    def extract_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            (chunk["doc_id"], chunk["tokens"])
            for chunk in iter_chunks(batches, "tokens")
        )

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_lists in extract_tokens(batches):
            sketches = Sketches(
                token_sets := TokenSets.of_lists(token_lists), min_percent
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(sketches.owners),
                    "size": token_sets.sizes[sketches.owners],
                    "band": sketches.bands,
                    "bits": sketches.bits(),
                    "keys": sketches.keys(),
                    "spare": sketches.spare,
                }
            )

    size, n_shared = col("size"), col("n_shared")
    max_total_size = call_function(
        "div", n_shared * (100 + min_percent), lit(min_percent)
    )
    return (
        sets.mapInArrow(compute_sketches, _SKETCHES_SCHEMA)
        .join(count_shared_keys(sets, extract_tokens, n_tokens), "doc_id")
        .filter(100 * n_shared >= min_percent * size)
        .withColumns({"reach": max_total_size - size, "n_private": size - n_shared})
    )


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return ``hub``, ``band`` and ``doc_id``, skipping up to ``spare`` most frequent keys per set."""
    sketch_keys = sketches.withColumn("key", explode("keys"))
    hub_id = F.min(struct("n_private", "size", "doc_id"))["doc_id"]
    buckets = materialize(
        sketch_keys.groupBy("key")
        .agg(count("*").alias("count"), hub_id.alias("hub"))
        .filter(col("count") > 1)
    )
    most_frequent_first = Window.partitionBy("doc_id", "band").orderBy(
        desc("count"), "hub"
    )
    return (
        skew_join(sketch_keys, buckets, ["key"], spread_by=["doc_id"], counts=buckets)
        .groupBy("doc_id", "band", "spare", "count", "hub")
        .agg(count("*").alias("n_keys"))
        .withColumn("keys_so_far", F.sum("n_keys").over(most_frequent_first))
        .filter(col("keys_so_far") > col("spare"))
        .select(*_CANDIDATE_GROUP_KEY, explode(array("doc_id", "hub")).alias("doc_id"))
        .distinct()
    )


def _as_join_side(members: DataFrame, alias: str) -> DataFrame:
    return members.select(
        *_CANDIDATE_GROUP_KEY,
        struct(*members.drop(*_CANDIDATE_GROUP_KEY).columns).alias(alias),
    )


def _hub_pairs(members: DataFrame) -> DataFrame:
    is_hub = col("doc_id") == col("hub")
    non_hubs = _as_join_side(members.filter(~is_hub), "a")
    hubs = _as_join_side(members.filter(is_hub), "b")
    return skew_join(non_hubs, hubs, _CANDIDATE_GROUP_KEY, spread_by=["a.doc_id"])


def _cross_component_pairs(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return each candidate group's unconnected pairs; one side is outside its largest component."""
    labelled = materialize(
        members.filter(col("doc_id") != col("hub"))
        .join(components.toDF("doc_id", "component"), "doc_id", "left")
        .withColumn("component", coalesce("component", "doc_id"))
    )
    size_bounds = F.min("smallest").alias("smallest"), F.max("furthest").alias(
        "furthest"
    )
    disconnected_groups = materialize(
        labelled.withColumns({"smallest": col("size"), "furthest": col("reach")})
        .groupBy(*_CANDIDATE_GROUP_KEY, "component")
        .agg(count("*").alias("count"), *size_bounds)
        .groupBy(*_CANDIDATE_GROUP_KEY)
        .agg(
            max_by("component", "count").alias("main"),
            count("*").alias("n_components"),
            F.sum("count").alias("count"),
            *size_bounds,
        )
        .filter(col("n_components") > 1)
    )
    candidates = materialize(
        skew_join(
            labelled,
            disconnected_groups,
            _CANDIDATE_GROUP_KEY,
            spread_by=["doc_id"],
            counts=disconnected_groups,
        )
        .filter((col("reach") >= col("smallest")) & (col("size") <= col("furthest")))
        .select(*labelled.columns, (col("component") == col("main")).alias("in_main"))
    )
    outside_main = candidates.filter(~col("in_main"))
    return salted_join(
        _as_join_side(outside_main, "a"),
        _as_join_side(candidates, "b"),
        _CANDIDATE_GROUP_KEY,
        _TILE_SETS,
    ).filter(col("b.in_main") | (col("a.component") < col("b.component")))


def _verify_pairs(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the ids of similar pairs, joining full sets only to pairs that pass the sketch filter."""
    candidates, metrics = materialize_with_metrics(
        pairs.filter(_may_be_similar(col("a"), col("b"), min_percent))
        .select(col("a.doc_id").alias("a"), col("b.doc_id").alias("b"))
        .distinct(),
        size=count("*"),
    )
    if not metrics["size"]:
        return candidates

    with_sets = candidates
    for side in ("a", "b"):
        tokens = sets.select(
            col("doc_id").alias(side), col("tokens").alias(f"{side}_tokens")
        )
        counts = candidates.groupBy(side).count()
        candidate_tokens = tokens.join(counts, side, "left_semi")
        with_sets = skew_join(
            with_sets,
            candidate_tokens,
            [side],
            spread_by=["a", "b"],
            counts=counts,
            slice_rows=_TILE_SETS,
        )
    intersection_size = F.size(array_intersect("a_tokens", "b_tokens")).cast("long")
    total_size = F.size("a_tokens").cast("long") + F.size("b_tokens")
    is_similar = (100 + min_percent) * intersection_size >= min_percent * total_size
    return materialize(with_sets.filter(is_similar).select("a", "b"))


def _may_be_similar(a: Column, b: Column, min_percent: int) -> Column:
    xor_popcounts = zip_with(
        a["bits"], b["bits"], lambda x, y: bit_count(x.bitwiseXOR(y))
    )
    hamming = aggregate(xor_popcounts, lit(0).cast("long"), lambda acc, x: acc + x)
    is_within_bound = (100 + min_percent) * hamming <= (100 - min_percent) * (
        a["size"] + b["size"]
    )
    return when((a["size"] <= b["reach"]) & (b["size"] <= a["reach"]), is_within_bound)
