import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from ratebook.llm.additive_model import AdditiveModel
from ratebook.llm.quality_classifier import (
    FEATURES,
    fit_quality_model,
    score_quality,
    text_features,
)
from tests.llm.corpus import TextGenerator, collect_by_id, make_df

LABELS_SCHEMA = "doc_id long, quality int"


def test_computes_expected_features():
    rows = text_features(pa.array([None, "Aa aa aa aa, #1\n", "", " "]))
    features = dict(zip(FEATURES, rows[1]))
    assert not rows[[0, 2, 3]].any()
    assert [
        features[name] for name in ("upper_case", "digits", "symbols", "commas")
    ] == [1 / 16] * 4
    assert features["mean_word_bytes"] == 11 / 5
    assert features["distinct_words"] == features["commonest_word"] == 3 / 5
    assert features["stuttered_words"] == 2 / 5


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).random((6_000, 4))
    labels = (features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)

    def held_out_accuracy(model):
        return ((model.predict(features[4_000:]) > 0.5) == labels[4_000:]).mean()

    pairwise_model = AdditiveModel.fit(features[:4_000], labels[:4_000], n_pairs=1)
    assert pairwise_model.terms[-1].features == (1, 3)
    assert held_out_accuracy(pairwise_model) > 0.95
    assert (
        held_out_accuracy(
            AdditiveModel.fit(features[:4_000], labels[:4_000], n_pairs=0)
        )
        < 0.6
    )


def test_classifies_unlabelled_documents_using_full_text(spark):
    generator = TextGenerator()
    texts = {
        i: " | ".join(generator.words(80)) if i % 3 == 0 else generator.prose(90)
        for i in range(300)
    }
    texts[300] = generator.prose(2_000) + " | ".join(generator.words(300_000))
    labels = [(i, int(i % 3 > 0)) for i in range(200)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    docs = make_df(spark, texts)
    model = fit_quality_model(
        docs, make_df(spark, labels, LABELS_SCHEMA), max_labelled=150
    )
    scores = collect_by_id(score_quality(docs, model), "score")
    assert {i for i, score in scores.items() if score < 0.5} == set(range(0, 301, 3))

    blank_scores = collect_by_id(
        score_quality(make_df(spark, {1: None, 2: ""}), model), "score"
    )
    assert 0 <= blank_scores[1] == blank_scores[2] <= 1


@pytest.mark.parametrize(
    ("count", "labels"), [(0, [(1, 1)]), (2, []), (2, [(1, 0), (1, 1)])]
)
def test_handles_duplicates_empty_input_missing_or_tied_labels_and_column_conflicts(
    spark, count, labels
):
    conflicting_cols = dict.fromkeys(["score", "label", "quality"], lit("x"))
    docs = make_df(spark, [(1, "a"), (None, "b")] * count).withColumns(conflicting_cols)
    result = score_quality(
        docs, fit_quality_model(docs, make_df(spark, labels, LABELS_SCHEMA))
    )
    assert [(row.score, row.label) for row in result.collect()] == [
        (0.5, "x")
    ] * 2 * count
