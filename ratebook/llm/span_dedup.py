"""Deduplicate passages within and across documents, keeping the first occurrence of each.

Every sentence starts a *span*: the shortest sequence of sentences too long to repeat by chance.
Spans are hashed and joined across the corpus, and sentences covered by a later occurrence of a span
are removed. Matching shuffles only hashes and offsets; text is shuffled only to apply the removals.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    get,
    length,
    lit,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from ratebook.functions.binding import let
from ratebook.llm.documents import DOCUMENT_KEY, select_versioned_texts, with_findings
from ratebook.llm.words import Words, iter_chunks
from ratebook.operators.joins import skew_join
from ratebook.sinks.scratch import materialize

_SENTENCE_MARKS = list(b".!?")
_CLAUSE_MARKS = list(b",;:")
_CLOSERS = list(b"\"')]")
_WORDS_PER_PIECE = 4
_SPANS_SCHEMA = (
    "doc_id long, version long, span long, start int, end int, is_echo boolean"
)


@dataclass(frozen=True)
class SpanConfig:
    """Settings for splitting text into sentences and spans.

    A sentence ends at a line feed, or at a word ending in ``.``, ``!`` or ``?``, optionally
    followed by a quote or bracket. A span has at least ``min_sentences`` sentences and
    ``min_words`` words. Sentences longer than ``min_words`` are split into clauses, and clauses
    that are still too long are split by word hash (content-defined chunking). This also detects
    passages that were pasted mid-sentence or that lack punctuation.
    """

    min_sentences: int = 2
    min_words: int = 20


def find_repeated_ranges(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Return ``doc_id``, ``version`` and the sorted UTF-8 byte ``ranges`` of duplicate spans.

    The first occurrence, by smallest ID and then by position in the text, is not included. Words
    are compared after ASCII lowercasing, ignoring the whitespace between them. Spans are matched by
    64-bit hash; with a trillion spans, about one in twenty million is affected by a collision.
    """
    texts = select_versioned_texts(docs).filter(col("doc_id").isNotNull())
    spans = materialize(
        texts.mapInArrow(lambda batches: _extract_spans(batches, config), _SPANS_SCHEMA)
    )
    distinct = spans.filter(~col("is_echo"))
    duplicates = materialize(
        distinct.groupBy("span")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("count"))
        .filter(col("count") > 1)
    )
    occurrences = skew_join(
        distinct, duplicates, ["span"], spread_by=["doc_id"], counts=duplicates
    )
    return (
        occurrences.filter(col("doc_id") > col("first_id"))
        .select(*spans.columns)
        .union(spans.filter("is_echo"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            let(sort_array(collect_set(struct("start", "end"))), _merge_ranges).alias(
                "ranges"
            )
        )
    )


def drop_repeated_spans(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove :func:`find_repeated_ranges` matches from ``text``, keeping trailing line breaks.

    Returns every row, adding ``n_removed`` (passages removed) and ``removed_chars`` (code points
    removed). Null or empty text is unchanged, and long text is not truncated. Rows that share an ID
    are all returned and are not deduplicated against each other. Rows with a null ID are excluded
    from matching and left unchanged. Empty input gives empty output. Input columns with the same
    names as the output columns are overwritten.
    """

    def deduplicate_text(text: Column, ranges: Column) -> Column:
        def build_result(remaining: Column) -> Column:
            removed_chars = coalesce(length(text) - length(remaining), lit(0))
            return struct(
                coalesce(remaining, text).alias("text"),
                coalesce(array_size(ranges), lit(0)).cast("long").alias("n_removed"),
                removed_chars.cast("long").alias("removed_chars"),
            )

        remaining = let(
            text.cast("binary"), lambda text_bytes: _remove_ranges(text_bytes, ranges)
        )
        return let(when(ranges.isNotNull(), remaining), build_result)

    findings = find_repeated_ranges(docs, config).withColumnRenamed("ranges", "finding")
    return with_findings(docs, findings, deduplicate_text)


def _extract_spans(
    batches: Iterator[pa.RecordBatch], config: SpanConfig
) -> Iterator[pa.RecordBatch]:
    """Emit one row per span. ``is_echo`` flags spans that occurred earlier in the same text."""
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        is_eol = _ends_line(words)
        bounds = _sentence_bounds(words, is_eol, config.min_words)
        first_idx = bounds[:-1]
        stop_sentences = np.maximum(
            np.arange(len(first_idx)) + config.min_sentences,
            np.searchsorted(bounds, first_idx + config.min_words),
        )
        stop_idx = np.append(bounds, bounds[-1] + 1).take(stop_sentences, mode="clip")
        text_idx = np.searchsorted(words.bounds, first_idx, "right") - 1
        valid = stop_idx <= words.bounds[text_idx + 1]
        text_idx, first_idx, last_idx = (
            text_idx[valid],
            first_idx[valid],
            stop_idx[valid] - 1,
        )

        hashes = words.run_hashes(first_idx, last_idx + 1 - first_idx).view(np.int64)
        is_repeat = np.ones(len(hashes), bool)
        is_repeat[np.unique(hashes + text_idx, return_index=True)[1]] = False
        # Include trailing whitespace in the span unless the span ends the line.
        ends = np.where(
            is_eol[last_idx],
            words.ends[last_idx],
            np.append(words.starts, 0)[last_idx + 1],
        )
        yield pa.record_batch(
            {
                **{name: chunk[name].take(text_idx) for name in DOCUMENT_KEY},
                "span": hashes,
                "start": (words.starts[first_idx] - words.text_bounds[text_idx]).astype(
                    np.int32
                ),
                "end": (ends - words.text_bounds[text_idx]).astype(np.int32),
                "is_echo": is_repeat,
            }
        )


def _ends_line(words: Words) -> np.ndarray:
    """Return a boolean mask marking the last word of each line."""
    line_breaks = np.append(np.flatnonzero(words.data == ord("\n")), words.text_bounds)
    is_line_start = np.zeros(len(words.starts) + 1, bool)
    is_line_start[np.searchsorted(words.starts, line_breaks)] = True
    return is_line_start[1:]


def _sentence_bounds(words: Words, is_eol: np.ndarray, max_words: int) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_byte = words.data[words.ends - 1]
    prev_byte = words.data[np.maximum(words.ends - 2, words.starts)]
    mark = np.where(np.isin(last_byte, _CLOSERS), prev_byte, last_byte)
    is_end = is_eol | np.isin(mark, _SENTENCE_MARKS)
    for is_fallback_end in (
        np.isin(mark, _CLAUSE_MARKS),
        words.hashes % _WORDS_PER_PIECE == 0,
    ):
        lengths = np.diff(np.flatnonzero(is_end), prepend=-1)
        is_end |= is_fallback_end & np.repeat(lengths > max_words, lengths)
    return np.insert(np.flatnonzero(is_end) + 1, 0, 0)


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent sorted ranges. Assumes end offsets are non-decreasing."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["end"] < right["start"], lit(True))

    opening = F.filter(ranges, lambda current, i: has_gap(get(ranges, i - 1), current))
    closing = F.filter(ranges, lambda current, i: has_gap(current, get(ranges, i + 1)))
    return zip_with(
        opening,
        closing,
        lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_ranges(text_bytes: Column, ranges: Column) -> Column:
    """Remove the sorted byte ranges and return the remaining bytes as a string."""
    starts = concat(array(lit(0)), ranges["end"])
    ends = concat(ranges["start"], array(length(text_bytes)))
    parts = zip_with(
        starts, ends, lambda a, b: substring(text_bytes, a + 1, b - a).cast("string")
    )
    return array_join(parts, "")
