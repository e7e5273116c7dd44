"""Approximate nearest-neighbour search by Jaccard similarity between sets with different labels.

Each *trial* computes a MinHash signature per set and sorts the sets by it. Two sets of similarity s
share a signature prefix of length k with probability s^k (LSH Forest; Bawa, Condie and Ganesan,
2005). Labels are randomly split into two halves, and each set is compared with the block of the
other half that it would sort into. This avoids an all-pairs comparison and prevents many sets with
the same label from masking candidates with other labels.

A block's bounds give the shared prefix length at or above which every candidate is guaranteed to
have been compared. That bounds the probability of missing a better match. Trials continue with
growing block sizes until the expected number of misses is within the caller's recall target.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ratebook.functions.binding import let
from ratebook.operators.joins import skew_join
from ratebook.operators.projection import record
from ratebook.operators.ranking import aggregate_by_ranges
from ratebook.operators.sizing import get_shuffle_partition_count
from ratebook.sinks.scratch import materialize, materialize_with_metrics

_MIN_HASHES = 24
_TRIALS_PER_PASS = 32
# Cap expected misses at this fraction of the allowed misses, leaving a margin for random variation.
_SAFETY_FACTOR = 0.5
_BLOCK_KEY = ["trial", "half", "block"]


def find_most_similar(
    sets_df: DataFrame,
    threshold: float,
    tolerance: float,
    recall: float,
    block_size: int = 32,
) -> DataFrame:
    """Find each set's most similar ``partner`` with another label, and their exact ``similarity``.

    Expects the columns ``id``, ``label`` and ``tokens`` (distinct integers). Only matches at or
    above ``threshold`` are returned. Of the sets that have such a match, a ``recall`` fraction get
    one within ``tolerance`` of the best.
    """
    sets_df = materialize(
        sets_df.repartition(get_shuffle_partition_count(sets_df), "id")
    )
    similarity = col("best.similarity")
    target = when(similarity >= threshold, similarity + tolerance).otherwise(threshold)
    # In each trial, a better match falls in the other half with probability 1/2.
    miss_probability = when(target >= 1, 0.0).otherwise(
        aggregate(
            "sure_from", lit(1.0), lambda acc, k: acc * (1 - F.pow(target, k) / 2)
        )
    )

    matches = None
    for pass_index in count():
        trials = range(
            pass_index * _TRIALS_PER_PASS, (pass_index + 1) * _TRIALS_PER_PASS
        )
        candidates = _find_block_candidates(sets_df, trials, block_size << pass_index)
        matches, metrics = materialize_with_metrics(
            (candidates if matches is None else candidates.union(matches))
            .groupBy("id")
            .agg(
                F.max("best").alias("best"),
                flatten(collect_list("sure_from")).alias("sure_from"),
            ),
            misses=F.sum(miss_probability),
            matched=count_if(similarity >= threshold),
        )
        if (metrics["misses"] or 0) <= _SAFETY_FACTOR * (1 - recall) * max(
            metrics["matched"], 1
        ):
            return matches.filter(similarity >= threshold).select(
                "id", "best.partner", similarity
            )


def _find_block_candidates(
    sets_df: DataFrame, trials: range, block_size: int
) -> DataFrame:
    """Return the ``best`` candidate in each set's block, per trial.

    ``sure_from`` is the shared prefix length at or above which the block holds every candidate.
    """

    def min_hash(seed: Column) -> Column:
        return array_min(
            transform("tokens", lambda token: F.hash(token, "trial", seed))
        )

    label_half = pmod(xxhash64("label", "trial"), lit(2))
    signatures = materialize(
        sets_df.withColumn("trial", explode(lit(list(trials))))
        .withColumn("hashes", transform(lit(list(range(_MIN_HASHES))), min_hash))
        .withColumn("is_listed", explode(lit([0, 1])))
        .withColumn("half", (label_half + col("is_listed")) % 2)
    )
    sort_cols = ["hashes", "is_listed", "id"]
    counts_df = aggregate_by_ranges(
        signatures, ["trial", "half"], sort_cols, F.sum, "is_listed"
    )
    ranked_df = materialize(counts_df.fillna(0, ["before"]))

    # Adjacent blocks overlap by one set, so anything sorted into a block lies within its bounds.
    block_ids = [
        expr(f"greatest(before - {offset}, 0) DIV {block_size}") for offset in (1, 0)
    ]
    blocks = materialize(
        ranked_df.filter("is_listed = 1")
        .withColumn("block", explode(array_distinct(array(*block_ids))))
        .groupBy(*_BLOCK_KEY)
        .agg(
            collect_list(struct("id", "tokens")).alias("members"),
            when(col("block") > 0, F.min("hashes")).alias("low_end"),
            when(F.count("*") > block_size, F.max("hashes")).alias("high_end"),
        )
    )
    probes = ranked_df.filter("is_listed = 0").withColumn("block", block_ids[0])
    prefix_length = greatest(
        _first_mismatch_position("low_end"),
        _first_mismatch_position("high_end"),
        lit(0),
    )
    # Probe rows are small but CPU-heavy, so stop Spark from coalescing them into a few tasks.
    probes = probes.repartition(get_shuffle_partition_count(probes), "id")
    return skew_join(probes, blocks, _BLOCK_KEY, "left", spread_by=["id"]).select(
        "id",
        array_max(transform("members", _score_candidate)).alias("best"),
        array(prefix_length).alias("sure_from"),
    )


def _first_mismatch_position(bound_col: str) -> Column:
    """Return the 1-based position where a set's signature first differs from a block bound."""
    hash_matches = zip_with("hashes", bound_col, lambda left, right: left == right)
    return when(col("hashes") == col(bound_col), float("inf")).otherwise(
        array_position(hash_matches, False)
    )


def _score_candidate(member: Column) -> Column:
    def build_match(intersection_size: Column) -> Column:
        union_size = size("tokens") + size(member["tokens"]) - intersection_size
        return record(similarity=intersection_size / union_size, partner=member["id"])

    return let(size(array_intersect("tokens", member["tokens"])), build_match)
