import numpy as np
import pytest
from pyspark.sql.functions import col, lit, size

from ratebook.llm.pii.detector import detect_pii, fit_detector, redact
from ratebook.llm.pii.examples import generate_synthetic_examples
from ratebook.llm.pii.trees import BoostedTrees
from tests.llm import brute_force
from tests.llm.corpus import TextGenerator, collect_by_id, make_df

# All addresses and numbers in this file are synthetic.
REDACTION_CASES = {
    "𝄞 ann@example.com, 10.0.0.1; 4111 1111 1111 1111.": "𝄞 [email], [ip]; [card].",
    "Write to ann [at] example [dot] com today": "Write to [email] today",
    "Call (212) 555-0142 or 212-555-0199.": "Call [phone] or [phone].",
    "+1 (212) 555-0142 192.168.100.200": "[phone] [ip]",
    "4111111111111111 5500005555555559": "[card] [card]",
    "Visa card: 4111 1111 1111 1112": "Visa card: [card]",
    "from 2001:db8:85a3:1234:5678:8a2e:370:7334 on": "from [ip] on",
    "Phone: 2125550142": "Phone: [phone]",
}
NON_PII_TEXTS = [
    "Order 2125550142 was sent at 12:30:45.",
    "Tracking 4111111111111112, version 999.1.2.3",
    "In 1990 1991 1992 1993 some 125 000 000 people looked at notes.txt",
    "",
    None,
]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def places(spans):
    return list(map(tuple, spans))


def test_rule_based_spans_match_brute_force_and_are_preserved(spark, detector):
    rng = TextGenerator().random
    fragments = (
        "a b.c @ @ . . _ - + +1 ( ) 0 00 25 255 256 1.2 4111 1111 é 𝄞 \n".split(" ")
        + [" "] * 3
    )
    texts = [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0255.0.00.1",
        "+123456789",
        "+12345678",
        "+1-2" * 9,
    ]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(400)] + list(
        REDACTION_CASES
    )
    for row in detect_pii(make_df(spark, enumerate(texts)), detector).collect():
        assert places(row.certain_spans) == brute_force.certain_spans(row.text)
        assert [
            span for span in row.spans if span in row.certain_spans
        ] == row.certain_spans


def test_model_detects_obfuscated_pii_and_ignores_hard_negatives(spark, detector):
    detections = detect_pii(
        make_df(spark, enumerate([*REDACTION_CASES, *NON_PII_TEXTS])), detector
    )
    result = detections.withColumn("redacted", redact(col("text"), col("spans")))
    assert collect_by_id(result, "redacted", key="text") == REDACTION_CASES | dict(
        zip(NON_PII_TEXTS, NON_PII_TEXTS)
    )


def test_precision_and_recall_on_held_out_examples(spark, detector):
    held_out = generate_synthetic_examples(spark, 2_000, seed=1).withColumnRenamed(
        "spans", "true_spans"
    )
    rows = detect_pii(held_out, detector).filter(size("certain_spans") == 0).collect()
    true_positives = sum(bool(row.spans and row.true_spans) for row in rows)
    assert true_positives / sum(bool(row.spans) for row in rows) > 0.93
    assert true_positives / sum(bool(row.true_spans) for row in rows) > 0.93


def test_handles_long_repetitive_text_and_many_matches(spark, detector):
    texts = ["1" * 300_000, "a" * 300_000 + "@", "a@" + "b." * 100_000, "+1 " * 50_000]
    texts = [f"{text}; ann@example.com" for text in [*texts, "a@b.cd " * 10_000]]
    spans_by_id = collect_by_id(
        detect_pii(make_df(spark, enumerate(texts)), detector), "certain_spans"
    )
    assert [len(spans_by_id[i]) for i in range(5)] == [1, 1, 2, 1, 10_001]
    assert all(spans_by_id[i][-1].end == len(text) for i, text in enumerate(texts))


def test_boosted_trees_spark_expression_matches_predict(spark):
    features = np.random.default_rng(0).integers(0, 5, (300, 4))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 1)
    trees = BoostedTrees.fit(features, labels, n_trees=10)
    result = make_df(spark, zip(features.tolist()), "x array<int>").select(
        trees.log_odds(col("x"))
    )
    assert [log_odds for (log_odds,) in result.collect()] == pytest.approx(
        trees.predict(features)
    )
    assert ((trees.predict(features) > 0) == labels).all()


@pytest.mark.parametrize("count", [0, 2])
def test_handles_duplicates_empty_input_no_training_data_and_column_conflicts(
    spark, count
):
    docs = make_df(spark, [(None, "a@b.c 212-555-0199")] * count).withColumn(
        "spans", lit(1)
    )
    result = detect_pii(docs, fit_detector(generate_synthetic_examples(spark, 0)))
    assert [places(row.spans) for row in result.collect()] == [
        [("email", 0, 5)]
    ] * count
