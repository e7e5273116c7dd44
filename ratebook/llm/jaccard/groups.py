"""Group near-duplicate documents, linked directly or transitively by similar word shingle sets.

Texts are scanned but never shuffled:

1. Deduplicate identical sets by fingerprint, keeping the smallest id as the leader.
2. Sketch every set and count its sketch keys that also occur in another set. Most sets share too
   few keys to have a match and are pruned.
3. Materialize the remaining sets, join them on their sketches and verify the pairs: see ``links``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, size, struct

from ratebook.llm.bit_filter import BitFilter
from ratebook.llm.documents import (
    DOCUMENT_KEY,
    semi_join_documents,
    select_versioned_texts,
    without,
)
from ratebook.llm.jaccard.links import similar_set_components
from ratebook.llm.jaccard.shared_keys import count_shared_keys
from ratebook.llm.jaccard.sketch import Sketches, TokenSets
from ratebook.llm.words import iter_chunks
from ratebook.operators.joins import skew_join
from ratebook.sinks.scratch import materialize, materialize_with_metrics

_PROFILES_SCHEMA = (
    "doc_id long, version long, n_shingles long, fingerprint binary, spare long"
)


def near_duplicate_groups(
    docs: DataFrame, min_percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Return one row per id with ``n_shingles`` and ``component_id``, its group's smallest id.

    Texts are split on ASCII whitespace and ASCII-lowercased. A document's set holds its distinct
    shingles of ``shingle_words`` words, or a single shingle of all its words if it has fewer. Two
    documents are linked if their Jaccard similarity is at least ``min_percent`` percent. There are
    no false negatives; shingles are compared by their 64-bit hashes.

    A text that is null or has no words has an empty set and matches nothing. Long texts are not
    truncated. If an id has several texts, the one with the lowest ``version`` is used; ``n_rows``
    is the id's row count. Rows with a null id are excluded, and empty input returns no rows. Other
    input columns are ignored.
    """
    if not 0 < min_percent <= 100:
        raise ValueError(f"min_percent must be from 1 to 100, not {min_percent}")
    texts = select_versioned_texts(docs).filter(col("doc_id").isNotNull())
    profiles, metrics = materialize_with_metrics(
        _build_profiles(texts, min_percent, shingle_words), n_tokens=F.sum("n_shingles")
    )
    exact_duplicates = materialize(
        profiles.filter(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("leader"), count("*").alias("count"))
        .filter(col("count") > 1)
    )
    members = materialize(
        skew_join(
            profiles,
            exact_duplicates,
            ["fingerprint"],
            "left",
            spread_by=["doc_id"],
            counts=exact_duplicates,
        )
        .withColumn("leader", coalesce("leader", "doc_id"))
        .drop("fingerprint", "count")
    )

    def extract_sketch_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in iter_chunks(batches):
            sketches = Sketches(
                TokenSets.of_texts(chunk["text"], shingle_words), min_percent
            )
            yield chunk["doc_id"].take(sketches.owners), sketches.keys()

    candidates = materialize(
        members.filter(col("doc_id") == col("leader"))
        .join(
            count_shared_keys(texts, extract_sketch_keys, metrics["n_tokens"] or 0),
            "doc_id",
        )
        .filter(col("n_shared") > col("spare"))
        .select(*DOCUMENT_KEY)
    )
    shingle_sets, metrics = materialize_with_metrics(
        _build_shingle_sets(candidates, texts, shingle_words),
        n_tokens=F.sum(size("tokens")),
    )
    components = similar_set_components(
        shingle_sets, metrics["n_tokens"] or 0, min_percent
    )
    leader_components = components.withColumnRenamed("node", "leader")
    return skew_join(
        members,
        leader_components,
        ["leader"],
        "left",
        spread_by=["doc_id"],
        counts=exact_duplicates,
    ).select(
        *DOCUMENT_KEY,
        "n_rows",
        "n_shingles",
        coalesce("component", "leader").alias("component_id"),
    )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one unchanged row per group, choosing a row with the group's smallest id.

    Rows that :func:`near_duplicate_groups` excluded are also kept.
    """
    is_canonical = col("doc_id") == col("component_id")
    has_duplicate_id = col("n_rows") > 1
    deduplicated = semi_join_documents(
        docs, groups.filter(is_canonical & has_duplicate_id)
    ).dropDuplicates(["doc_id"])
    return without(docs, groups.filter(~is_canonical | has_duplicate_id)).union(
        deduplicated
    )


def _build_profiles(
    texts: DataFrame, min_percent: int, shingle_words: int
) -> DataFrame:
    def compute_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = TokenSets.of_texts(chunk["text"], shingle_words)
            sketches = Sketches(sets, min_percent)
            min_spare = sets.sizes.copy()
            np.minimum.at(min_spare, sketches.owners, sketches.spare)
            profile_columns = {
                "n_shingles": sets.sizes,
                "fingerprint": sets.fingerprints(),
                "spare": min_spare,
            }
            yield pa.record_batch(
                {name: chunk[name] for name in DOCUMENT_KEY} | profile_columns
            )

    min_version_profile = F.min(struct("version", "n_shingles", "fingerprint", "spare"))
    return (
        texts.mapInArrow(compute_profiles, _PROFILES_SCHEMA)
        .groupBy("doc_id")
        .agg(min_version_profile.alias("chosen"), count("*").alias("n_rows"))
        .select("doc_id", "n_rows", "chosen.*")
    )


def _build_shingle_sets(
    candidates: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    id_filter = BitFilter.of(candidates, "doc_id")

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filtered = (
            batch.filter(id_filter.may_hold(batch["doc_id"].to_numpy()))
            for batch in batches
        )
        for chunk in iter_chunks(filtered):
            tokens = TokenSets.of_texts(chunk["text"], shingle_words).lists()
            yield chunk.select(DOCUMENT_KEY).append_column("tokens", tokens)

    return (
        texts.mapInArrow(
            extract_shingles, "doc_id long, version long, tokens array<long>"
        )
        .join(candidates, list(DOCUMENT_KEY), "left_semi")
        .dropDuplicates(list(DOCUMENT_KEY))
        .drop("version")
    )
