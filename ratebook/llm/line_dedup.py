"""Deduplicate boilerplate lines, such as menus and footers, keeping each in only one document.

Only line hashes are sorted: they are range-partitioned, then ordered by hash, document and
position. A single pass over that order determines which occurrences to keep, and the result is
aggregated into one bitmap per document. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    bit_get,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    flatten,
    length,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from ratebook.functions.binding import let
from ratebook.llm.columns import WHITESPACE, ascii_lower, split_lines
from ratebook.llm.documents import DOCUMENT_KEY, select_versioned_texts, with_findings
from ratebook.sinks.scratch import materialize

_BITS_PER_WORD = 64
# Sample 1 in N documents to detect hot keys, whose rows are pruned before the range sort. Sampling
# only determines which code path a key takes and does not affect the result.
_SAMPLE_MODULUS = 32
_MAX_FREQUENT_KEYS = 20_000


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``version`` and ``keep`` for each document with lines to drop.

    A line's key is the line trimmed of ASCII whitespace and ASCII-lowercased. A key of at least
    ``min_chars`` code points that occurs under at least ``min_docs`` ids is kept only under the
    largest id, which retains all of its occurrences.

    ``keep`` is a bitmap compressed by omitting all-ones words: an array of (``word``, ``bits``)
    structs, where bit ``b`` is set if the line at zero-based index ``64 * word + b`` is kept.
    """
    lines = materialize(_hash_lines(docs, min_chars))
    flagged = lines.withColumn("stays", lit(False)).unionByName(
        _find_first_occurrences(lines, min_docs).withColumn("stays", lit(True))
    )
    line_bit = call_function(
        "shiftleft", lit(1).cast("long"), col("position") % _BITS_PER_WORD
    )
    keep_mask = bit_or(when(col("stays"), line_bit).otherwise(0))
    return (
        flagged.groupBy(
            *DOCUMENT_KEY, (col("position") / _BITS_PER_WORD).cast("int").alias("word")
        )
        .agg(keep_mask.bitwiseOR(bitwise_not(bit_or(line_bit))).alias("bits"))
        .filter(col("bits") != -1)
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(struct("word", "bits"))).alias("keep"))
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of ``text`` by bitmap; add ``n_lines`` (original count) and ``n_dropped``."""

    def filter_lines(text: Column, bitmap: Column) -> Column:
        def build_result(lines: Column) -> Column:
            dropped = flatten(transform(bitmap, _cleared_positions))
            kept_positions = array_except(sequence(lit(0), size(lines) - 1), dropped)
            filtered_text = array_join(
                transform(kept_positions, lambda i: lines[i]), "\n"
            )
            return struct(
                when(bitmap.isNull(), text).otherwise(filtered_text).alias("text"),
                size(lines).cast("long").alias("n_lines"),
                coalesce(array_size(dropped), lit(0)).cast("long").alias("n_dropped"),
            )

        return let(split_lines(text), build_result)

    return with_findings(
        docs, bitmaps.select(*DOCUMENT_KEY, col("keep").alias("finding")), filter_lines
    )


def drop_shared_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Return every row with the duplicate lines found by :func:`build_keep_bitmaps` removed.

    A null or empty text counts as one empty line and is unchanged; a text with every line dropped
    becomes empty. Long texts are not truncated. Rows that share an id count as one document, and
    all are returned. Rows with a null id are neither counted nor modified. Empty input returns no
    rows. Existing ``n_lines`` and ``n_dropped`` columns are replaced.
    """
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars, min_docs))


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    stripped = btrim("line", lit(WHITESPACE))
    return (
        select_versioned_texts(docs)
        .filter(col("doc_id").isNotNull())
        .select(
            *DOCUMENT_KEY, posexplode(split_lines("text")).alias("position", "line")
        )
        .filter(length(stripped) >= min_chars)
        .select(
            unhex(md5(ascii_lower(stripped))).alias("key"), *DOCUMENT_KEY, "position"
        )
    )


def _find_first_occurrences(lines: DataFrame, min_docs: int) -> DataFrame:
    """Return each key's lines with the largest id, or all if it has fewer than ``min_docs`` ids."""
    key_window = Window.partitionBy("key").orderBy(desc("doc_id"))
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def keep_top_docs(df: DataFrame) -> DataFrame:
        # Documents ranked past min_docs drop the line anyway and aren't needed to check the threshold.
        ranked = df.withColumn("rank", dense_rank().over(key_window))
        return ranked.filter(col("rank") <= min_docs)

    frequent_keys = broadcast(materialize(_find_frequent_keys(lines)))
    # Spark also applies the rank limit before the shuffle, so each task emits few rows per key.
    pruned_lines = keep_top_docs(lines.join(frequent_keys, "key", "left_semi")).drop(
        "rank"
    )
    sorted_lines = (
        lines.join(frequent_keys, "key", "left_anti")
        .unionByName(pruned_lines)
        .repartitionByRange("key")
        .sortWithinPartitions("key", desc("doc_id"), "position")
    )
    return (
        keep_top_docs(sorted_lines)
        .withColumn("n_docs", F.max("rank").over(unbounded_window))
        .filter((col("rank") == 1) | (col("n_docs") < min_docs))
        .select(*lines.columns)
    )


def _find_frequent_keys(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(pmod(xxhash64("doc_id"), lit(_SAMPLE_MODULUS)) == 0)
        .groupBy("key")
        .count()
        .filter(col("count") > 1)
        .orderBy(desc("count"))
        .limit(_MAX_FREQUENT_KEYS)
        .select("key")
    )


def _cleared_positions(entry: Column) -> Column:
    bit_indices = sequence(lit(0), lit(_BITS_PER_WORD - 1))
    cleared = F.filter(bit_indices, lambda bit: bit_get(entry["bits"], bit) == 0)
    return transform(cleared, lambda bit: entry["word"] * _BITS_PER_WORD + bit)
