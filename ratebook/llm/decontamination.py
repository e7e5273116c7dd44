"""Detect benchmark contamination in documents with a prefix-filtered set containment join.

Benchmark items are split into short word *windows*, each represented as a set of (shingle, offset)
pairs. A document span that contains enough of that set must contain one of its rarest shingles,
the *prefix* (Chaudhuri, Ganti and Kaushik, 2006), so only prefixes need to be joined:

1. Scan the corpus to count the benchmark's shingles and rank them by frequency.
2. Scan it again to emit each occurrence of a prefix shingle with its surrounding words.
3. Join the occurrences to the windows, keeping those where the document is long enough and the
   aligned window falls within its bounds.
4. Verify each candidate by comparing the aligned span with the window word by word.

The benchmark can be any size: it uses a shuffle join, and only size-bounded filters are broadcast.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_first,
    ceil,
    col,
    collect_set,
    flatten,
    inline,
    isnotnull,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    when,
)

from ratebook.functions.binding import let
from ratebook.llm.bit_filter import BitFilter
from ratebook.llm.documents import DOCUMENT_KEY, select_versioned_texts, without
from ratebook.llm.words import (
    Words,
    to_list_array,
    iter_chunks,
    enumerate_runs,
    build_tokenizer_table,
)
from ratebook.operators.joins import salted_join
from ratebook.sinks.scratch import materialize, materialize_with_metrics

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_PUNCTUATION_TOKENIZER_TABLE = build_tokenizer_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
_PROBES_SCHEMA = """doc_id long, version long, n_words long, probes array<struct<
    shingle: long, position: long, context_start: long, context: array<binary>>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    min_percent: int = 100,
) -> DataFrame:
    """Return one row per document with its matches against ``benchmark`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches wherever at least ``min_percent`` percent of its shingles appear at the same offsets.
    ASCII case and punctuation are ignored. The output columns are ``doc_id``, ``version``,
    ``n_words``, ``hit_words`` (sorted, zero-based positions of the words inside matches),
    ``item_ids`` (sorted) and ``contaminated``.

    Null and empty texts have no words: such documents are clean and such items match nothing. Long
    texts are not truncated. An item with a null id produces hits but is not listed. Duplicate items
    count once, as do rows with the same id (including null) and text. Frequency ties go to the
    earlier shingle, which does not affect the result. An empty corpus returns no rows, and an empty
    benchmark leaves every document clean. Other input columns are ignored.
    """
    texts = select_versioned_texts(docs)
    shingles, metrics = materialize_with_metrics(
        _window_shingles(benchmark, window_words, shingle_words),
        widths=collect_set("width"),
    )
    widths = sorted(metrics["widths"] or [shingle_words])
    prefixes = materialize(
        _select_prefix_shingles(
            shingles, _count_corpus_shingles(texts, shingles, widths), min_percent
        )
    )
    doc_probes = materialize(
        _build_probes(texts, prefixes, widths, window_words, shingle_words)
    )

    start = col("position") - col("offset")
    length = size("words")
    is_long_enough = col("n_words") >= length
    is_in_bounds = (start >= 0) & (start + length <= col("n_words"))
    span = F.slice("context", start - col("context_start") + 1, length)
    is_contained = let(span, _count_aligned_shingles) >= col("needed")
    hits = (
        salted_join(
            doc_probes.select(*DOCUMENT_KEY, "n_words", inline("probes")),
            prefixes,
            ["shingle"],
        )
        .filter(
            when(
                is_long_enough & is_in_bounds & (start >= col("context_start")),
                is_contained,
            )
        )
        .select(
            *DOCUMENT_KEY,
            "item_id",
            sequence(start, start + length - 1).alias("positions"),
        )
    )
    hit_words = array_distinct(flatten(collect_set("positions")))
    return (
        doc_probes.drop("probes")
        .unionByName(hits, allowMissingColumns=True)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.max("n_words").alias("n_words"),
            sort_array(hit_words).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("contaminated", size("hit_words") > 0)
    )


def drop_contaminated(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, leaving the rest unchanged."""
    return without(docs, findings.filter("contaminated"))


def _window_shingles(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return one row per shingle ``offset`` in each distinct window of each benchmark item."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.of(chunk["text"], _PUNCTUATION_TOKENIZER_TABLE)
            item_indices, starts, lengths = words.windows(window_words)
            widths = np.minimum(lengths, shingle_words)
            n_shingles = lengths - widths + 1
            window_indices, offsets = enumerate_runs(n_shingles)
            hashes = words.run_hashes(
                starts[window_indices] + offsets, widths[window_indices]
            )
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"].take(item_indices),
                    "words": words.runs(starts, lengths),
                    "width": widths,
                    "shingles": to_list_array(hashes.view(np.int64), n_shingles),
                }
            )

    items = benchmark.select("item_id", "text")
    schema = f"item_id {items.dtypes[0][1]}, words array<binary>, width long, shingles array<long>"
    return (
        items.mapInArrow(extract_windows, schema)
        .distinct()
        .select(
            "item_id",
            "words",
            "width",
            posexplode("shingles").alias("offset", "shingle"),
        )
    )


def _find_candidate_shingles(
    words: Words, widths: Sequence[int], shingle_filter: BitFilter
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, width and hash of shingles passing the filter, in text order."""
    candidates = []
    for width in widths:
        text_indices, starts, lengths = words.windows(width)
        hashes = words.run_hashes(starts, lengths).view(np.int64)
        is_candidate = shingle_filter.may_hold(hashes) & (lengths == width)
        candidates.append(
            [column[is_candidate] for column in (text_indices, starts, lengths, hashes)]
        )
    columns = np.concatenate(candidates, axis=1)
    return tuple(columns[:, np.argsort(columns[0], kind="stable")])


def _count_corpus_shingles(
    texts: DataFrame, shingles: DataFrame, widths: Sequence[int]
) -> DataFrame:
    shingle_filter = BitFilter.of(shingles, "shingle")

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.of(chunk["text"], _PUNCTUATION_TOKENIZER_TABLE)
            *_, hashes = _find_candidate_shingles(words, widths, shingle_filter)
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["shingle", "count"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, count long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("count").alias("count"))


def _select_prefix_shingles(
    shingles: DataFrame, counts: DataFrame, min_percent: int
) -> DataFrame:
    """Select each window's ``k + 1`` rarest shingles, where a match may be missing up to ``k``."""
    n_shingles = size("words") - col("width") + 1
    rarest_first = Window.partitionBy("item_id", "words").orderBy(
        asc_nulls_first("count"), "offset"
    )
    return (
        shingles.join(counts, "shingle", "left")
        .withColumn("needed", ceil(n_shingles * min_percent / 100))
        .withColumn("rank", row_number().over(rarest_first))
        .filter((col("rank") <= n_shingles - col("needed") + 1) & isnotnull("count"))
        .drop("rank", "count")
    )


def _build_probes(
    texts: DataFrame,
    prefixes: DataFrame,
    widths: Sequence[int],
    window_words: int,
    shingle_words: int,
) -> DataFrame:
    """Return each document's word count and its candidate prefix shingles with their context."""
    prefix_filter = BitFilter.of(prefixes, "shingle")

    def extract_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.of(chunk["text"], _PUNCTUATION_TOKENIZER_TABLE)
            text_indices, starts, lengths, hashes = _find_candidate_shingles(
                words, widths, prefix_filter
            )
            margin = np.where(lengths == shingle_words, window_words - shingle_words, 0)
            text_start = words.bounds[text_indices]
            ctx_start = np.maximum(starts - margin, text_start)
            ctx_stop = np.minimum(
                starts + lengths + margin, words.bounds[text_indices + 1]
            )
            probes = pa.StructArray.from_arrays(
                [
                    hashes,
                    starts - text_start,
                    ctx_start - text_start,
                    words.runs(ctx_start, ctx_stop - ctx_start),
                ],
                ["shingle", "position", "context_start", "context"],
            )
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in DOCUMENT_KEY},
                    "n_words": words.counts,
                    "probes": to_list_array(
                        probes, np.bincount(text_indices, minlength=len(chunk))
                    ),
                }
            )

    return texts.mapInArrow(extract_probes, _PROBES_SCHEMA)


def _count_aligned_shingles(stretch: Column) -> Column:
    width = col("width")
    positions = sequence(lit(1), size("words") - width + 1)
    return size(
        F.filter(
            positions,
            lambda i: F.slice(stretch, i, width) == F.slice("words", i, width),
        )
    )
