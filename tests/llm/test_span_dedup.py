import pytest
from pyspark.sql.functions import lit

from ratebook.llm.span_dedup import SpanConfig, drop_repeated_spans
from tests.llm.corpus import TextGenerator, collect_by_id, make_df
from tests.support import assert_same_rows


def test_keeps_only_first_occurrence_of_passage(spark):
    generator = TextGenerator()
    passage = generator.sentences(7)
    short_span = generator.sentences(2)
    repeated = generator.sentences(3)
    texts = {
        1: f"Één. {passage} Two.",
        2: f"Drié. {passage.upper().replace(' ', '  ')} Four.",
        3: f"Five.\n{passage}\nSix. {short_span}",
        4: passage,
        5: f"Seven. {short_span} Yes. No. Yes.\nEight. Yes. No. Yes.",
        6: f"{repeated} Nine. {repeated} Ten. {repeated}",
        7: None,
        8: "",
    }
    result = drop_repeated_spans(make_df(spark, texts)).collect()
    changed = {
        2: "Drié. Four.",
        3: f"Five.\n\nSix. {short_span}",
        4: "",
        6: f"{repeated} Nine. Ten. ",
    }
    assert {row.doc_id: row.text for row in result} == texts | changed
    assert {row.doc_id: row.n_removed for row in result if row.n_removed} == {
        2: 1,
        3: 1,
        4: 1,
        6: 2,
    }
    assert all(
        r.removed_chars == len(texts[r.doc_id] or "") - len(r.text or "")
        for r in result
    )


@pytest.mark.parametrize("joint", [", ", " "])
def test_detects_passage_embedded_in_sentence_with_or_without_commas(spark, joint):
    generator = TextGenerator()
    passage = joint.join(generator.text(11) for _ in range(5))
    texts = {i: f"{generator.text(6)} {passage} {generator.text(6)}." for i in range(2)}
    assert collect_by_id(drop_repeated_spans(make_df(spark, texts)), "n_removed") == {
        0: 0,
        1: 1,
    }


def test_matches_brute_force(spark):
    rng = TextGenerator().random
    sentence_pool = ["a b.", "c!", "d e f?", "g h.", "i."]
    docs = {i: rng.choices(sentence_pool, k=rng.randrange(9)) for i in range(80)}
    seen, expected = set(), {}
    for doc_id, sentences in docs.items():
        drop_indices = set()
        for start in range(len(sentences) - 2):
            span = tuple(sentences[start : start + 3])
            drop_indices.update(range(start, start + 3) if span in seen else ())
            seen.add(span)
        expected[doc_id] = " ".join(
            s for i, s in enumerate(sentences) if i not in drop_indices
        )

    texts = {doc_id: " ".join(sentences) for doc_id, sentences in docs.items()}
    result = collect_by_id(
        drop_repeated_spans(make_df(spark, texts), SpanConfig(3, 3)), "text"
    )
    assert {doc_id: text.strip() for doc_id, text in result.items()} == expected


def test_deduplicates_passage_across_many_documents_and_at_end_of_long_document(spark):
    generator = TextGenerator()
    passage = generator.sentences(3)
    long_text = generator.sentences(60_000)
    texts = dict.fromkeys(range(5_000), passage) | {9_999: f"{long_text} {passage}"}
    result = collect_by_id(
        drop_repeated_spans(make_df(spark, texts)).filter("text <> ''"), "text"
    )
    assert result == {0: passage, 9_999: f"{long_text} "}


@pytest.mark.parametrize("count", [0, 2])
def test_handles_duplicate_rows_null_ids_empty_input_and_column_collisions(
    spark, count
):
    passage = TextGenerator().sentences(3)
    colliding_cols = dict.fromkeys(["version", "finding", "n_removed"], lit("x"))
    docs = make_df(
        spark, [(None, passage), (1, passage), (2, passage)] * count
    ).withColumns(colliding_cols)
    expected = [(None, passage, 0, "x"), (1, passage, 0, "x"), (2, "", 1, "x")] * count
    result = drop_repeated_spans(docs).select("doc_id", "text", "n_removed", "version")
    assert_same_rows(result.collect(), expected)
