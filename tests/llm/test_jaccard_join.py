import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ratebook.llm.jaccard.groups import deduplicate_by_group, near_duplicate_groups
from ratebook.llm.jaccard.sketch import Sketches, TokenSets
from tests.llm import brute_force
from tests.llm.corpus import TextGenerator, make_df
from tests.support import assert_same_rows, values

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 300), st.integers(30, 100), st.integers(0, 40), st.randoms())
def test_similar_sets_share_more_keys_than_spare_count(
    n_common, percent, skew_bits, rng
):
    """`skew_bits` concentrates the tokens in a few blocks to simulate severe hash skew."""
    n_differing = n_common * (100 - percent) // percent
    tokens = [
        rng.getrandbits(52) >> skew_bits << 12 | i
        for i in range(n_common + n_differing)
    ]
    split_index = rng.randint(n_common, len(tokens))
    sets = sorted(tokens[:split_index]), sorted(
        tokens[:n_common] + tokens[split_index:]
    )
    sizes = np.array([len(members) for members in sets])
    sketches = Sketches(
        TokenSets(np.array(sets[0] + sets[1], np.uint64), sizes), percent
    )

    a, b = np.flatnonzero(sketches.bands == int(sizes.min()).bit_length() - 1)
    assert (
        len(set(sketches.keys()[a].as_py()) & set(sketches.keys()[b].as_py()))
        > sketches.spare[[a, b]].max()
    )
    differing_bits = (
        sketches.bits()[a].values.to_numpy() ^ sketches.bits()[b].values.to_numpy()
    )
    assert np.unpackbits(differing_bits.view(np.uint8)).sum() <= n_differing


def edge_case_texts():
    generator = TextGenerator()
    texts = [
        None,
        "",
        " \n",
        " ",
        "a",
        "A",
        "a b",
        "a  B\n",
        "é",
        "É",
        "x " * 9,
        "x " * 90,
    ]
    # Pairs with a Jaccard similarity of exactly 3/4 or just below.
    for n_common, n_extra in [(3, 1), (30, 10), (29, 10), (96, 32), (95, 32)]:
        texts += [
            common := generator.text(n_common + 4),
            f"{common} {generator.text(n_extra)}",
        ]
    # Edited variants, with and without the original in the corpus.
    for n_words, min_edits in [(140, 0), (70, 1), (33, 0)]:
        original = generator.text(n_words)
        texts += [generator.edited(original, min_edits + i % 5) for i in range(60)]
    # A transitive chain of sliding windows whose first and last do not overlap.
    words = generator.words(300)
    texts += [" ".join(words[start : start + 60]) for start in range(0, 240, 7)]
    # A shared passage with suffixes of varying length, plus near-duplicates that also contain it.
    passage = generator.text(60)
    texts += [f"{passage} {generator.text(n)}" for n in range(5, 60)]
    texts += [f"{text} {generator.text(2)}" for text in texts[-20:]]
    texts += [long_text := generator.text(60_000), generator.edited(long_text, 1_000)]
    generator.random.shuffle(texts)
    return dict(enumerate(texts, -50))


@pytest.mark.parametrize(("percent", "width"), [(75, 5), (50, 3)])
def test_matches_brute_force(spark, percent, width):
    texts = edge_case_texts()
    groups = near_duplicate_groups(make_df(spark, texts), percent, width)
    assert values(groups, *RESULT_COLUMNS) == brute_force.jaccard_components(
        texts, percent, width
    )


def test_groups_thousands_of_exact_and_near_duplicates(spark):
    generator = TextGenerator()
    exact = generator.text(30)
    near = generator.text(60)
    texts = [
        (exact, generator.edited(near, i > 1), generator.text(20))[i % 3]
        for i in range(7_500)
    ]
    groups = near_duplicate_groups(make_df(spark, enumerate(texts)))
    expected = [(i, i if i % 3 == 2 else i % 3) for i in range(7_500)]
    assert values(groups, "doc_id", "component_id") == expected


@pytest.mark.parametrize("count", [0, 2])
def test_handles_duplicates_null_ids_empty_input_and_column_conflicts(spark, count):
    conflicting_cols = dict.fromkeys(["version", "component_id", "n_rows"], lit("x"))
    docs = make_df(
        spark, [(None, "a"), (1, "a"), (2, "A"), (3, None)] * count
    ).withColumns(conflicting_cols)
    groups = near_duplicate_groups(docs)
    assert values(groups, *RESULT_COLUMNS) == [(1, 1, 1), (2, 1, 1), (3, 0, 3)] * bool(
        count
    )
    deduplicated = deduplicate_by_group(docs, groups)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id").collect(), zip([1, 3, None, None] * bool(count))
    )
