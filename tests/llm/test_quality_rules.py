import math

import pytest
from pyspark.sql.functions import lit

from ratebook.llm.quality_rules import (
    NgramRatios,
    fit_ngram_ratios,
    apply_quality_rules,
)
from tests.llm import brute_force
from tests.llm.corpus import TextGenerator, collect_by_id, make_df

NEUTRAL_RATIOS = NgramRatios((0,))
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def make_ids_df(spark, doc_ids):
    return make_df(spark, zip(doc_ids), "doc_id long")


def test_computes_expected_metrics(spark):
    text = "a b c a b c é𝄞\n \nx#y <z>\n \nx#y <z>"
    (row,) = (
        apply_quality_rules(make_df(spark, {1: text}), NEUTRAL_RATIOS)
        .select(METRIC_COLUMNS)
        .collect()
    )
    assert tuple(row) == (11, 20, 6, 1, 6)


def test_metrics_match_brute_force_on_edge_cases_and_long_texts(spark):
    rng = TextGenerator().random
    fragments = ["a", "A", "b", "é", "#", "\xa0", " ", " ", "\n", "\t", "\x0b", "\r\n"]
    texts = [
        None,
        "",
        " \n ",
        "a",
        "a a",
        "a a a",
        "a a a a",
        TextGenerator().prose(100_000),
        "x " * 100_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    metrics = (
        apply_quality_rules(make_df(spark, enumerate(texts)), NEUTRAL_RATIOS)
        .orderBy("doc_id")
        .select(METRIC_COLUMNS)
    )
    assert list(map(tuple, metrics.collect())) == list(
        map(brute_force.text_measures, texts)
    )


def test_thresholds_are_inclusive(spark):
    generator = TextGenerator()
    texts = [
        generator.text(49),
        generator.text(50),
        "a " * 25 + generator.text(25),
        "a " * 26 + generator.text(25),
    ]
    passed_by_id = collect_by_id(
        apply_quality_rules(
            make_df(spark, enumerate(texts)), NEUTRAL_RATIOS, min_score=0.0
        ),
        "kept",
    )
    assert passed_by_id == {0: False, 1: True, 2: True, 3: False}


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    docs = make_df(spark, [(1, "a b"), (2, "c c"), (None, None)])
    ratios = fit_ngram_ratios(docs, make_ids_df(spark, [1, 1, None]), smoothing=1.0)
    scores = collect_by_id(apply_quality_rules(docs, ratios), "log_ratio")
    untrusted_score = (2 * math.log(1 / 2) + math.log(1 / 1.5)) / 3
    assert scores == pytest.approx(
        {1: math.log(2 / 1.5), 2: untrusted_score, None: 0}, abs=0.006
    )


def test_rejects_low_quality_text_and_keeps_unlabelled_prose(spark):
    generator = TextGenerator()
    texts = [generator.prose(200) for _ in range(80)]
    texts += [
        separator.join(generator.words(100)) for separator in (" | ", "$$$ ", "!! ") * 4
    ]
    docs = make_df(spark, enumerate(texts))
    ratios = fit_ngram_ratios(docs, make_ids_df(spark, range(40)), max_trusted=30)
    filtered_docs = apply_quality_rules(docs, ratios).filter("kept")
    assert sorted(row.doc_id for row in filtered_docs.collect()) == list(range(80))
    assert ratios == fit_ngram_ratios(
        docs.repartition(5), make_ids_df(spark, range(40)), max_trusted=30
    )


@pytest.mark.parametrize("count", [0, 2])
def test_handles_duplicates_empty_input_no_trusted_docs_and_column_conflicts(
    spark, count
):
    conflicting_cols = dict.fromkeys(["kept", "tokens", "is_trusted"], lit("x"))
    docs = make_df(spark, [(1, TextGenerator().text(60))] * count).withColumns(
        conflicting_cols
    )
    result = apply_quality_rules(docs, fit_ngram_ratios(docs, make_ids_df(spark, [])))
    assert [(r.kept, r.log_ratio, r.tokens) for r in result.collect()] == [
        (True, 0, "x")
    ] * count
