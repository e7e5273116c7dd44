"""Tests for the LLM corpus queries and pipeline on the stock dataset."""

import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from ratebook.llm import queries
from ratebook.llm.tables import DOCUMENTS, read_documents
from ratebook.sinks.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import TextGenerator, collect_by_id, make_df, physical_plan
from tests.support import assert_matches_statement, values


def column(data_dir, table, value_col, key_col="doc_id"):
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns[key_col], columns[value_col]))


@pytest.fixture(scope="module")
def texts(stock_dir):
    return column(stock_dir, "documents", "text")


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.deduplicated_lines]
)
def test_query_matches_reference_sql(spark, stock_dir, query):
    assert_matches_statement(query(spark, stock_dir), query.__name__, stock_dir)


def test_url_verdicts_cover_all_pages_without_html_scan_or_shuffle(spark, stock_dir):
    result = queries.url_verdicts(spark, stock_dir)
    urls = column(stock_dir, "pages", "url", "page_id")
    assert collect_by_id(result, "verdict", "page_id").keys() == urls.keys()
    assert not re.search("html|Exchange", physical_plan(result))


def test_quality_verdicts_keep_high_quality_and_reject_low_quality(
    spark, stock_dir, texts
):
    result = queries.quality_verdicts(spark, stock_dir)
    rows = result.collect()
    labels = column(stock_dir, "labels", "quality")
    assert {r.doc_id: r[1:6] for r in rows} == {
        i: brute_force.text_measures(t) for i, t in texts.items()
    }
    confusion = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert confusion[1, False] <= 0.01 * confusion[1, True]
    assert confusion[0, True] <= 0.05 * confusion[0, False]
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))


def test_deduplicated_spans_shorten_only_later_duplicates(spark, stock_dir, texts):
    result = collect_by_id(queries.deduplicated_spans(spark, stock_dir), "text")
    seen = set()
    for doc_id, text in sorted(texts.items()):
        ngrams = brute_force.runs(brute_force.words(brute_force.lower(text)), 16)
        if len(set(ngrams) - seen) == len(ngrams):
            assert result[doc_id] == text
        elif seen.issuperset(ngrams) and len(ngrams) > 35:
            assert len(result[doc_id]) < len(text) / 2
        seen.update(ngrams)


def test_near_duplicates(spark, stock_dir, texts):
    result = queries.near_duplicates(spark, stock_dir)
    assert values(result, *result.columns) == sorted(
        brute_force.jaccard_components(texts)
    )
    assert_matches_statement(result, "near_duplicates", stock_dir)


def test_personal_data(spark, stock_dir, texts):
    result = queries.personal_data(spark, stock_dir)
    rows = result.collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = [
            ":".join(map(str, span))
            for span in brute_force.certain_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == brute_force.sha256(",".join(spans))
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", texts[row.doc_id])
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))


def test_quality_scores_on_held_out_labels(spark, stock_dir, texts):
    rows = queries.quality_scores(spark, stock_dir).collect()
    assert {r.doc_id: r.held_out for r in rows} == {
        i: zlib.crc32(b"%d" % i) % 5 == 0 for i in texts
    }
    labels = column(stock_dir, "labels", "quality")
    correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert sum(correct) >= 0.95 * len(correct) > 0


def test_source_mix_is_within_half_a_document_of_each_target(spark, stock_dir, texts):
    rows = queries.source_mix(spark, stock_dir).collect()
    assert {r.doc_id: r.size for r in rows} == {
        i: len(brute_force.words(t)) for i, t in texts.items()
    }
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(r.taken for r in source_rows) - target)
            <= max(r.size for r in source_rows) / 2 + 1
        )


def test_each_pipeline_stage_processes_previous_stage_output(spark, stock_dir, texts):
    docs = read_documents(spark, stock_dir)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == list(DOCUMENTS.columns.items())
        docs = materialize(stage(spark, docs, stock_dir))
        stage_outputs.append(collect_by_id(docs, "text"))
    filtered, line_deduped, doc_deduped, decontaminated, mixed = stage_outputs

    assert filtered.items() < texts.items()
    assert line_deduped == {
        row[0]: row[1] for row in brute_force.remove_shared_lines(filtered)
    }
    canonical_ids = {
        component for _, _, component in brute_force.jaccard_components(line_deduped)
    }
    assert (
        doc_deduped
        == {doc_id: line_deduped[doc_id] for doc_id in canonical_ids}
        != line_deduped
    )
    overlaps = brute_force.contamination(
        doc_deduped, column(stock_dir, "benchmark", "text", "item_id").items()
    )
    assert (
        decontaminated
        == {doc_id: doc_deduped[doc_id] for doc_id, _, hit, _ in overlaps if not hit}
        != doc_deduped
    )
    assert mixed.items() < decontaminated.items()
    assert docs.where(col("n_chars") != length("text")).isEmpty()
    assert docs.count() > len(mixed)


@pytest.mark.parametrize("count", [0, 2])
def test_stages_handle_nulls_duplicates_empty_input_and_column_collisions(
    spark, stock_dir, count
):
    generator = TextGenerator()
    rows = [
        (1, generator.prose(30_000)),
        (2, None),
        (3, ""),
        (None, generator.prose(60)),
    ] * count
    extra_cols = [
        "kept",
        "given",
        "n_lines",
        "n_dropped",
        "version",
        "component_id",
        "contaminated",
    ]
    docs = make_df(spark, [(*row, None, None, None) for row in rows], DOCUMENTS.schema)
    docs = materialize(docs.withColumns(dict.fromkeys(extra_cols, lit("x"))))
    expected_counts = [
        2 * count,
        4 * count,
        3 * bool(count) + count,
        4 * count,
        2 * count,
    ]
    for (_, stage), n_rows in zip(corpus_pipeline.STAGES, expected_counts):
        result = stage(spark, docs, stock_dir)
        assert result.dtypes[: len(docs.columns)] == docs.dtypes
        assert values(result, *extra_cols) == [("x",) * len(extra_cols)] * n_rows
