from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from ratebook.llm.mixing import mix_sources, explode_copies, assign_round_robin_weights
from ratebook.operators import joins
from tests.llm import brute_force
from tests.llm.corpus import TextGenerator, collect_by_id, make_df
from tests.support import values

SIZED = "doc_id long, source string, n long"
WEIGHTS = "source string, weight double"


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    docs = make_df(
        spark, zip(["b", None, "a10", "a2", "", "B", "b", "𝄞", "～"]), "source string"
    )
    expected = {"": 1, "B": 2, "a10": 3, "a2": 1, "b": 2, "～": 3, "𝄞": 1, None: 2}
    assert (
        collect_by_id(
            assign_round_robin_weights(docs, (1, 2, 3)), "weight", key="source"
        )
        == expected
    )


def test_redistributes_excess_from_capped_sources(spark):
    docs = make_df(
        spark, [(1, "a", 1), (2, "b", 12), (3, None, 87), (4, "z", 0)], SIZED
    )
    weights = make_df(
        spark, {"a": 3.0, "b": 2.0, None: 1.0, "z": 1.0, "absent": 5.0}, WEIGHTS
    )
    mixed = mix_sources(docs, weights, col("n"))
    expected = [(1, 3.0, 3), (2, 36.0, 3), (3, 61.0, 1), (4, 0.0, 0)]
    assert values(mixed, "doc_id", "target", "copies") == expected
    assert values(explode_copies(mixed), "copy") == [1, 1, 1, 2, 2, 3, 3]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_samples_follow_hash_order_and_are_nested_across_budgets(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = TextGenerator().random
    weights = {"hot": 1.0, "b": 2.0, None: 3.0}
    budgets = (0.1, 1.0, 5.0)
    rows = [
        (i, rng.choices(list(weights), [20, 8, 1])[0], rng.randint(1, 99))
        for i in range(6_000)
    ]
    mixed = mix_sources(
        make_df(spark, rows, SIZED), make_df(spark, weights, WEIGHTS), col("n"), budgets
    )
    result = mixed.orderBy(shiftrightunsigned(xxhash64(lit(0), "doc_id"), 1)).collect()

    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    for budget in budgets:
        for source, target in brute_force.mix_targets(
            sizes, weights, budget * sizes.total()
        ).items():
            full_passes, remaining = divmod(round(target), sizes[source])
            for row in (r for r in result if (r.budget, r.source) == (budget, source)):
                assert row.target == pytest.approx(target)
                assert row.copies == full_passes + (2 * remaining > row.n)
                remaining -= row.n
    copies = {(row.doc_id, row.budget): row.copies for row in result}
    assert all(
        copies[i, 0.1] <= copies[i, 1.0] <= copies[i, 5.0] == 3 for i in range(6_000)
    )


@pytest.mark.parametrize("count", [0, 2])
def test_handles_nulls_duplicates_empty_input_and_column_conflicts(spark, count):
    conflicting_cols = dict.fromkeys(
        ["size", "copies", "ticket", "group", "doc"], lit("x")
    )
    rows = [(1, "a", 5), (2, "a", None), (None, "b", 5)] * count
    docs = make_df(spark, rows, SIZED).withColumns(conflicting_cols)
    mixed = mix_sources(docs, assign_round_robin_weights(docs, (1, 4)), col("n"))
    expected = [(1, 5, 0, "x"), (2, 0, 0, "x"), (None, 5, 2, "x")]
    assert values(mixed, "doc_id", "size", "copies", "ticket") == [
        row for row in expected for _ in range(count)
    ]
