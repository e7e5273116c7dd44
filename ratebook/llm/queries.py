"""Queries that run each operator on its full input table with production settings.

Most return compact reports with digests instead of text. Call the operators for the full output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    sort_array,
    transform,
)

from ratebook.llm.chat import expand_replies
from ratebook.llm.columns import null_to_empty, split_words
from ratebook.llm.decontamination import find_contamination
from ratebook.llm.jaccard.groups import near_duplicate_groups
from ratebook.llm.line_dedup import drop_shared_lines
from ratebook.llm.mixing import mix_sources, assign_round_robin_weights
from ratebook.llm.pii.detector import detect_pii, fit_detector
from ratebook.llm.pii.examples import generate_synthetic_examples
from ratebook.llm.pii.spans import KINDS
from ratebook.llm.quality_classifier import fit_quality_model, score_quality
from ratebook.llm.quality_rules import fit_ngram_ratios, apply_quality_rules
from ratebook.llm.span_dedup import drop_repeated_spans
from ratebook.llm.tables import BENCHMARK, CONVERSATIONS, LABELS, PAGES, read_documents
from ratebook.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from ratebook.sinks.scratch import materialize
from ratebook.sources.inputs import read_input

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
SOURCE_WEIGHTS = (1, 2, 3)
MIN_QUALITY_SCORE = 0.3
HOLDOUT_MODULUS = 5


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of documents labelled high quality and not labelled toxic."""
    labels = read_input(spark, data_dir, LABELS)
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    return classify_urls(read_input(spark, data_dir, PAGES), URL_RULES).drop(
        "url", "html"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document by length, repetition and similarity to trusted documents."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return apply_quality_rules(
        docs, fit_ngram_ratios(docs, trusted_ids(spark, data_dir))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def deduplicated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate spans removed, plus removal counts."""
    return drop_repeated_spans(read_documents(spark, data_dir).select("doc_id", "text"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the high-confidence PII matches in each document and list all spans to redact."""

    def format_spans(spans_col: str) -> Column:
        parts = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("certain_spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    detector = fit_detector(generate_synthetic_examples(spark))
    return detect_pii(read_documents(spark, data_dir), detector).select(
        "doc_id",
        *map(count_spans, KINDS),
        sha2(format_spans("certain_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` labels."""
    is_holdout = crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0
    docs = read_documents(spark, data_dir)
    model = fit_quality_model(
        docs, read_input(spark, data_dir, LABELS).filter(~is_holdout)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return score_quality(docs, model).select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping words and matched items."""
    benchmark = read_input(spark, data_dir, BENCHMARK)
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example, with its loss mask, for each reply in the conversations."""
    return expand_replies(read_input(spark, data_dir, CONVERSATIONS))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix the same size as the corpus."""
    size = F.size(split_words("text")).alias("size")
    sizes = materialize(
        read_documents(spark, data_dir).select("doc_id", "source", size)
    )
    mixed = mix_sources(
        sizes, assign_round_robin_weights(sizes, SOURCE_WEIGHTS), col("size")
    )
    n_sampled = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", n_sampled, "source", "copies"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of dropped duplicate lines and a digest of its remaining text."""
    return drop_shared_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )
