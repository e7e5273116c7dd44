import pytest
from pyspark.sql.functions import lit

from ratebook.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.corpus import TextGenerator, collect_by_id, make_df
from tests.support import values

ITEMS_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ("doc_id", "n_words", "hit_words", "item_ids")


def test_finds_expected_ngram_matches(spark):
    items = [
        (7, "a b c d e f g h i j k"),
        (8, "x_y"),
        (9, " ?! "),
        (10, None),
        (None, "solo"),
    ]
    texts = {
        1: "z B,c;d E f-g h i j\nk z",
        2: "b c d e f g h i j",
        3: "x y x y solo",
        4: "xy é y",
        5: None,
    }
    result = find_contamination(
        make_df(spark, texts), make_df(spark, items * 2, ITEMS_SCHEMA)
    )
    assert values(result, *RESULT_COLUMNS) == [
        (1, 12, list(range(1, 11)), [7]),
        (2, 9, [], []),
        (3, 5, [0, 1, 2, 3, 4], [8]),
        (4, 3, [], []),
        (5, 0, [], []),
    ]


def test_matches_brute_force_with_frequent_passage_and_long_text(spark):
    generator = TextGenerator()

    def small_vocab_text(n_words):
        return " ".join(generator.random.choices(["a", "B", "É"], [4, 4, 1], k=n_words))

    passage = generator.text(12)
    items = [
        *enumerate(small_vocab_text(n) for n in [3, 4, 5, 6, 9, 10, 11, 25, 25]),
        (50, passage),
    ]
    texts = [small_vocab_text(n % 40) for n in range(200)] + [passage] * 2_500
    texts = dict(enumerate([*texts, f"{generator.text(400_000)} {passage}"]))
    result = find_contamination(
        make_df(spark, texts), make_df(spark, items, ITEMS_SCHEMA)
    )
    assert values(result, *RESULT_COLUMNS) == list(
        brute_force.contamination(texts, items)
    )


def test_partial_containment_requires_longer_prefix(spark):
    texts = {1: "a b c d z f g h i j", 2: "a z c d z f g h z j", 3: "d e f"}
    items = make_df(
        spark, [("q1", "a b c d e f g h i j")], "item_id string, text string"
    )
    result = find_contamination(
        make_df(spark, texts), items, shingle_words=2, min_percent=75
    )
    assert collect_by_id(result, "item_ids") == {1: ["q1"], 2: [], 3: []}


@pytest.mark.parametrize(("count", "n_items"), [(0, 1), (2, 0), (2, 1)])
def test_handles_duplicates_null_ids_empty_input_and_column_conflicts(
    spark, count, n_items
):
    conflicting_cols = dict.fromkeys(["version", "contaminated", "item_id"], lit("x"))
    rows = [(1, "bad"), (1, "good"), (None, "bad"), (None, "good")] * count
    docs = make_df(spark, rows).withColumns(conflicting_cols)
    result = find_contamination(
        docs, make_df(spark, [(1, "bad")] * n_items, ITEMS_SCHEMA)
    )
    clean_docs = drop_contaminated(docs, result)
    assert clean_docs.columns == docs.columns
    assert values(clean_docs, "text") == sorted(
        t for _, t in rows if t == "good" or not n_items
    )
