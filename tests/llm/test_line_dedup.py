import pytest
from pyspark.sql.functions import lit

from ratebook.llm.line_dedup import drop_shared_lines, build_keep_bitmaps
from tests.llm import brute_force
from tests.llm.corpus import TextGenerator, collect_by_id, make_df
from tests.support import assert_same_rows

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")
FOOTER = "a footer of twenty c"


def test_drops_expected_shared_lines(spark):
    short_line = "é" * 19
    rare_line = "found in two documents only"
    texts = {
        1: f"{FOOTER}\n{short_line}\n{rare_line}\n{rare_line}",
        2: f"{short_line}\n \t{FOOTER.upper()}\r\n\n{rare_line}",
        3: FOOTER,
        4: f"{FOOTER}\n{short_line}\n{FOOTER} ",
        5: None,
        6: "",
    }
    expected = [
        (1, f"{short_line}\n{rare_line}\n{rare_line}", 4, 1),
        (2, f"{short_line}\n\n{rare_line}", 4, 1),
        (3, "", 1, 1),
        (4, texts[4], 3, 0),
        (5, None, 1, 0),
        (6, "", 1, 0),
    ]
    assert_same_rows(
        drop_shared_lines(make_df(spark, texts)).select(*RESULT_COLUMNS).collect(),
        expected,
    )


def test_sparse_bitmap_stores_only_words_with_dropped_lines(spark):
    texts = {1: "\n" * 127 + f"{FOOTER}\n" + "\n" * 500, 2: f"x\n{FOOTER}", 3: FOOTER}
    bitmaps = collect_by_id(build_keep_bitmaps(make_df(spark, texts)), "keep")
    assert bitmaps == {1: [(1, 2**63 - 1)], 2: [(0, ~0b10)]}


@pytest.mark.usefixtures("many_partitions")
def test_matches_brute_force_with_frequent_line_and_long_text(spark):
    generator = TextGenerator()
    line_pool = [generator.text(4) for _ in range(2_500)] + [
        "É" * 20,
        "é" * 20,
        "\xa0" + FOOTER,
        "",
    ]

    def make_text(n_lines):
        return "\n".join([FOOTER, *generator.random.choices(line_pool, k=n_lines)])

    texts = {i: make_text(i % 4) for i in range(3_000)} | {-1: make_text(100_000)}
    result = drop_shared_lines(make_df(spark, texts)).select(*RESULT_COLUMNS)
    assert_same_rows(result.collect(), brute_force.remove_shared_lines(texts))


@pytest.mark.parametrize("count", [0, 2])
def test_handles_duplicates_null_ids_empty_input_and_column_conflicts(spark, count):
    conflicting_cols = dict.fromkeys(
        ["line", "version", "finding", "n_lines"], lit("x")
    )
    rows = [
        (None, FOOTER),
        (1, FOOTER),
        (1, f"own\n{FOOTER}"),
        (2, FOOTER),
        (3, FOOTER),
    ] * count
    result = drop_shared_lines(make_df(spark, rows).withColumns(conflicting_cols))
    expected = [
        (None, FOOTER, 1, 0),
        (1, "", 1, 1),
        (1, "own", 2, 1),
        (2, "", 1, 1),
        (3, FOOTER, 1, 0),
    ]
    assert_same_rows(result.select(*RESULT_COLUMNS).collect(), expected * count)
    assert {"line", "version", "finding"} < set(result.columns)
