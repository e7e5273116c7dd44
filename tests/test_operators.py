"""Tests comparing the operators for large and skewed groups with brute-force results.

Thresholds are set low so that a few hundred rows exercise the large-group code paths.
"""

import statistics
from collections import Counter
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from ratebook.operators import joins
from ratebook.operators.chains import resolve_chain_ends, steps_from_start
from ratebook.operators.components import connected_components
from ratebook.operators.dominance import find_best_dominating_candidate
from ratebook.operators.joins import Lookup, salted_join, skew_join
from ratebook.operators.medians import aggregate_with_medians
from ratebook.operators.ranking import with_global_order, with_position, with_rank
from ratebook.operators.regression import fit_ridge
from ratebook.operators.similarity import find_most_similar
from ratebook.operators.sizing import (
    MAX_ROWS_PER_TASK,
    collect_bounded,
    has_skewed_group,
    spread,
)
from ratebook.schemas.table import DECIMAL
from tests.support import assert_same_rows

PARAMETRIZE_STRATEGIES = pytest.mark.parametrize(
    "task_rows", [MAX_ROWS_PER_TASK, 3], ids=["window", "ranges"]
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def random():
    return Random(5)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_rank_handles_skewed_ties_and_null_keys(
    spark, random, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    keys = [50] * 100 + [None] * 9 + list(range(1, 100))
    rows = [
        (random.choice(["a", "a", "b", None]), random.choice(keys)) for _ in range(400)
    ]
    df = spark.createDataFrame(rows, "sheet string, key int")
    expected = [
        (s, k, 1 + sum(s == t and (j or 0) < (k or 0) for t, j in rows))
        for s, k in rows
    ]
    assert_same_rows(with_rank(df, ["sheet"], ["key"], "rank").collect(), expected)


def test_large_group_sort_is_distributed_across_tasks(spark):
    df = spark.range(4_000, numPartitions=16).selectExpr(
        "0 AS sheet", "id * (id % 2) AS key"
    )
    ordered_df = with_global_order(df, ["sheet", "key"]).withColumn(
        "task", spark_partition_id()
    )
    assert max(Counter(row.task for row in ordered_df.collect()).values()) < 1_000


@pytest.mark.parametrize("chunk_rows", [1, 8, 13])
def test_position_handles_dense_and_sparse_ids(spark, random, chunk_rows):
    ids = {*range(-40, 120), *(random.randrange(-(2**63), 2**63) for _ in range(60))}
    rows = [(random.choice("ab"), row_id) for row_id in ids]
    df = spark.createDataFrame(rows, "run string, id bigint")
    result_df = with_position(df, ["run"], "id", chunk_rows)

    positions = {(r, i): sum(r == s and j < i for s, j in rows) for r, i in rows}
    assert_same_rows(
        result_df.collect(),
        [(*row, p // chunk_rows, p) for row, p in positions.items()],
    )


def test_salted_join_with_hot_keys_on_either_side(spark):
    left_keys = ["both"] * 20 + ["left"] * 30 + ["right", "cold", None] + ["alone"] * 9
    right_keys = ["both"] * 17 + ["right"] * 25 + ["left", "cold", "other"] + [None] * 9
    left_df = spark.createDataFrame(enumerate(left_keys), "a int, key string")
    right_df = spark.createDataFrame(enumerate(right_keys), "b int, key string")
    joined_df = salted_join(left_df, right_df, ["key"], slice_rows=4)
    assert_same_rows(joined_df.collect(), left_df.join(right_df, "key").collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_matches_regular_join_and_splits_hot_key(
    spark, no_automatic_broadcast, how
):
    skewed_df = spark.range(9_000).selectExpr(
        "id", "if(id % 3 > 0, 7, nullif(id, 0)) AS key"
    )
    lookup_df = spark.range(1, 5_000).selectExpr("INT(id) AS key", "-id AS value")
    joined_df = skew_join(
        skewed_df, lookup_df, ["key"], how, spread_by=["id"], slice_rows=100
    )
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert_same_rows(
        [row[:-1] for row in rows], skewed_df.join(lookup_df, "key", how).collect()
    )
    assert max(Counter(row.task for row in rows).values()) < 2_500


def test_lookup_size_is_measured_in_bytes(spark):
    texts_df = spark.range(2).selectExpr("id", "array(repeat('é', 500)) AS texts")
    assert Lookup(texts_df, 2_100).is_small and not Lookup(texts_df, 2_000).is_small


def test_connected_components_handles_long_path_and_star_centered_on_max_id(
    spark, random
):
    path = list(range(40))
    random.shuffle(path)
    edges = [*zip(path, path[1:]), *((9_999, i) for i in range(100, 3_000)), (50, 50)]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = [(i, 0) for i in range(1, 40)] + [
        (i, 100) for i in [*range(101, 3_000), 9_999]
    ]
    assert_same_rows(components_df.collect(), expected)


@PARAMETRIZE_STRATEGIES
def test_best_dominating_candidate_matches_brute_force(spark, random, task_rows):
    def make_shape():
        sizes = (
            random.randint(1, 21),
            Decimal(random.randint(1, 9)) / 4,
            random.randint(-1, 4),
        )
        return random.choice("ab"), sizes[0], sizes[1], Decimal(sizes[2])

    shapes = {
        make_shape(): (random.choice([None, random.randrange(50)]), n % 3 > 0)
        for n in range(300)
    }
    df = spark.createDataFrame(
        [(*key, *value) for key, value in shapes.items()],
        f"location string, vcpus int, instance_memory {DECIMAL}, gpus {DECIMAL}, "
        "candidate int, is_wanted boolean",
    )

    def find_best(target):
        dominating = [
            s
            for s in shapes
            if s[0] == target[0] and all(a >= b for a, b in zip(s, target))
        ]
        return min(
            (shapes[s][0] for s in dominating if shapes[s][0] is not None), default=None
        )

    expected = [
        (*key, find_best(key)) for key, (_, is_target) in shapes.items() if is_target
    ]
    assert_same_rows(
        find_best_dominating_candidate(df, ["location"], task_rows).collect(), expected
    )


@pytest.fixture
def links(random):
    """Build a graph with a long chain, a long cycle with a tail, and dangling and random links."""
    chain = {node: node + 1 for node in range(150)} | {150: None}
    cycle = {node: node + 1 for node in range(200, 270)} | {270: 207}
    random_links = {
        node: random.choice([None, 999, *range(300, 340)]) for node in range(300, 340)
    }
    return chain | cycle | random_links | {400: 400, 401: 100, 402: 999}


def traverse_links(links, node):
    visited = []
    while node is not None and node not in visited:
        visited.append(node)
        node = links.get(node)
    return visited, node is not None


def test_resolve_chain_ends(spark, links):
    def find_chain_end(node):
        visited, has_cycle = traverse_links(links, node)
        return (
            (None,) * 3
            if has_cycle
            else (visited[-1], len(visited) - 1, visited[-1] in links)
        )

    ends_df = resolve_chain_ends(
        spark.createDataFrame(links.items(), "node int, successor int")
    )
    assert_same_rows(
        ends_df.collect(), [(*link, *find_chain_end(link[0])) for link in links.items()]
    )


def test_steps_from_start(spark, links):
    starts = (3, 200, 300, 400)
    df = spark.createDataFrame(links.items(), "node int, successor int")
    reachable_df = steps_from_start(
        df.withColumn("is_start", col("node").isin(*starts))
    )
    expected = [
        (node, n)
        for start in starts
        for n, node in enumerate(traverse_links(links, start)[0])
    ]
    assert_same_rows(reachable_df.collect(), expected)


@pytest.mark.parametrize("held_values", [100_000, 2_000, 20])
def test_medians_are_exact(spark, random, held_values):
    groups = {
        n: [random.expovariate(1) for _ in range(n)] for n in (1, 2, 7, 5_000, 5_001)
    }
    groups[0] = [0.0] * 1_500 + [1.0] * 1_500
    groups[-1] = sorted(random.choice([0.25, random.random()]) for _ in range(4_000))
    rows = [
        (key, x, x if x > 2 else None)
        for key, numbers in groups.items()
        for x in numbers
    ]
    df = spark.createDataFrame(rows, "key int, dense double, sparse double")

    def median(numbers):
        return statistics.median(numbers) if numbers else None

    medians_df = aggregate_with_medians(
        df, ["key"], ["dense", "sparse"], held_values=held_values
    )
    expected = [
        (key, median(xs), median([x for x in xs if x > 2]))
        for key, xs in groups.items()
    ]
    assert_same_rows(medians_df.collect(), expected)


def test_ridge_handles_collinear_and_all_zero_features(spark, random):
    x = np.array([(n, 4 * n, 0, random.random()) for n in range(1, 60)], dtype=float)
    y = np.array([random.random() * 9 for _ in x])
    df = spark.createDataFrame(np.column_stack([x, y]).tolist(), list("abcdy"))
    count, *weights = fit_ridge(df, [], list("abcd"), "y", 1.0).first()
    assert count == len(x)
    assert weights == pytest.approx(
        np.linalg.solve(x.T @ x + np.eye(4), x.T @ y), abs=1e-9
    )


def jaccard(a, b):
    return len(a & b) / len(a | b)


@pytest.mark.parametrize(
    "hot_share", [0, 1 / 3], ids=["mixed labels", "one huge tight family"]
)
def test_most_similar_finds_nearest_neighbors_with_high_recall(
    spark, random, hot_share
):
    def make_labeled_set(index):
        if index < 900 * hot_share:
            return "hot", {10 * i for i in range(24)} | {1_000 + index // 2}
        tokens = {
            10 * i + min(random.randrange(4), random.randrange(3)) for i in range(24)
        }
        return f"family {index // 4}", tokens

    sets = {str(index): make_labeled_set(index) for index in range(900)}
    rows = [(name, label, list(tokens)) for name, (label, tokens) in sets.items()]
    df = spark.createDataFrame(rows, "id string, label string, tokens array<bigint>")
    matches = find_most_similar(df, 0.5, 0.05, recall=0.9).collect()

    best_scores = {
        name: max(
            jaccard(tokens, other)
            for other_label, other in sets.values()
            if other_label != label
        )
        for name, (label, tokens) in sets.items()
    }
    assert len({row.id for row in matches}) == len(matches)
    for name, neighbor, similarity in matches:
        assert sets[name][0] != sets[neighbor][0]
        assert similarity == jaccard(sets[name][1], sets[neighbor][1]) >= 0.5
    near_best_count = sum(
        row.similarity >= best_scores[row.id] - 0.05 for row in matches
    )
    assert near_best_count >= 0.95 * sum(
        similarity >= 0.5 for similarity in best_scores.values()
    )


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), 3)) == 3
    with pytest.raises(ValueError, match="at most 3"):
        collect_bounded(spark.range(4), 3)


def test_group_is_skewed_if_it_exceeds_task_limit_or_causes_straggler(spark):
    def make_keyed_df(row_count, key_expr):
        return spark.range(row_count).selectExpr(f"{key_expr} AS key")

    assert has_skewed_group(make_keyed_df(300_000, "IF(id % 3 > 0, 0, id)"), ["key"])
    assert not has_skewed_group(make_keyed_df(300_000, "id % 1000"), ["key"])
    assert not has_skewed_group(make_keyed_df(300, "0"), ["key"])
    assert has_skewed_group(make_keyed_df(300, "0"), ["key"], task_rows=299)


def test_spread_repartitions_only_with_fewer_partitions_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    single_partition_df, parallel_df = (
        spark.range(100, numPartitions=n) for n in (1, cores)
    )
    assert spread(single_partition_df, "id").rdd.getNumPartitions() == min(cores, 16)
    assert spread(parallel_df, "id") is parallel_df
