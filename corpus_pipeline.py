"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage
except the last preserves its input columns. The last returns the training mix, with one row per
sampled copy of a document, numbered by ``copy``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from ratebook.llm.columns import split_words
from ratebook.llm.decontamination import drop_contaminated, find_contamination
from ratebook.llm.jaccard.groups import deduplicate_by_group, near_duplicate_groups
from ratebook.llm.line_dedup import drop_shared_lines
from ratebook.llm.mixing import mix_sources, explode_copies, assign_round_robin_weights
from ratebook.llm.quality_rules import fit_ngram_ratios, apply_quality_rules
from ratebook.llm.queries import SOURCE_WEIGHTS, trusted_ids
from ratebook.llm.tables import BENCHMARK, read_documents
from ratebook.sinks.scratch import materialize_and_cleanup
from ratebook.sources.inputs import read_input


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or dissimilar to the trusted documents."""
    ratios = fit_ngram_ratios(docs, trusted_ids(spark, sf_dir))
    scored_df = apply_quality_rules(
        docs.select("text", struct("*").alias("given")), ratios
    )
    return scored_df.filter("kept").select("given.*")


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many documents and update ``n_chars`` if present."""
    metadata = struct("*").withField("text", lit(""))
    deduped_df = drop_shared_lines(
        docs.select("doc_id", "text", metadata.alias("given"))
    )
    updated = col("given").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("n_dropped") > 0, length("text")).otherwise(
            col("given.n_chars")
        )
        updated = updated.withField("n_chars", n_chars)
    return deduped_df.select(updated.alias("updated")).select("updated.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID per group."""
    return deduplicate_by_group(docs, near_duplicate_groups(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(
        docs, find_contamination(docs, read_input(spark, sf_dir, BENCHMARK))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source has its target share of the word count."""
    weights = assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return explode_copies(mix_sources(docs, weights, size(split_words("text"))))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_cleanup(stage, spark, docs, sf_dir)
    return docs
