"""Reject documents that are short, repetitive or dissimilar to a trusted corpus.

Unigrams and bigrams are hashed into a fixed number of buckets. Counting them gives two multinomial
distributions, one for the trusted documents and one for the whole corpus. A document's score is the
log-likelihood ratio between the two, divided by its number of n-grams (the importance weight of
Xie, Santurkar, Ma and Liang, NeurIPS 2023, with a threshold instead of random resampling).

Fitting is a single scan that shuffles one row per bucket and task. Scoring is map-only. Both use
only built-in Spark functions.
"""

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ratebook.functions.binding import let
from ratebook.llm.columns import (
    WORD,
    null_to_empty,
    split_on_spaces,
    split_lines,
    split_words,
)
from ratebook.llm.documents import with_struct_fields

_SYMBOL = r"[#*$%&|<>]"
# A run of these characters becomes its own token. Common sentence punctuation is excluded.
_SEPARATOR_PATTERN = (
    "[" + re.escape('!"#$%&()*+/:;<=>?@[\\]^_`{|}~\t\n\x0b\x0c\r') + "]+"
)
# Fixed-point scale: log ratios are stored as integers so that sums are exact in any order.
_PARTS_PER_NAT = 100


@dataclass(frozen=True)
class NgramRatios:
    """Per-bucket log(trusted probability / corpus probability), in hundredths of a nat."""

    log_ratios: tuple[int, ...]

    def score(self, text: Column | str) -> Column:
        """Return the mean log ratio of the text's unigrams and bigrams in nats, or 0 if none."""
        # A single string reaches the JVM in one call and is constant-folded into an array there.
        table = split(lit(",".join(map(str, self.log_ratios))), ",").cast("array<int>")

        def lookup_ratio(*ngram: Column) -> Column:
            return table[_hash_bucket(len(self.log_ratios), *ngram)]

        def mean_ratio(tokens: Column) -> Column:
            def score_token(token: Column, next_token: Column) -> Column:
                bigram = when(next_token.isNull(), 0).otherwise(
                    lookup_ratio(token, next_token)
                )
                return lookup_ratio(token) + bigram

            ratios = zip_with(tokens, _drop_first(tokens), score_token)
            total = aggregate(ratios, lit(0).cast("long"), lambda acc, x: acc + x)
            return total / greatest(2 * size(tokens) - 1, lit(1)) / _PARTS_PER_NAT

        return let(_tokens(text), mean_ratio)


def fit_ngram_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    n_buckets: int = 1 << 16,
    smoothing: float = 10.0,
    max_trusted: int = 500_000,
) -> NgramRatios:
    """Fit log ratios from n-gram counts in documents with a trusted ``doc_id`` and in the corpus.

    At most ``max_trusted`` trusted ids are sampled by hash; this bounds the broadcast size, so
    texts are never shuffled. Each bucket gets a pseudocount of ``smoothing`` trusted n-grams, and a
    proportional one in the corpus, which shrinks rare buckets toward 0. With no trusted text, all
    ratios are 0. Every row is counted, including duplicates; a null id is never trusted.
    """
    trusted = (
        trusted_ids.select("doc_id", lit(True).alias("is_trusted"))
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
    )
    token = col("token")
    prev_token = get("tokens", col("place") - 1)
    bigram = when(col("place") > 0, _hash_bucket(n_buckets, prev_token, token))
    counts = (
        docs.select("doc_id", _tokens("text").alias("tokens"))
        .join(broadcast(trusted), "doc_id", "left")
        .select(
            "is_trusted", "tokens", posexplode_outer("tokens").alias("place", "token")
        )
        .filter(token.isNotNull())
        .select(
            "is_trusted",
            explode(array(_hash_bucket(n_buckets, token), bigram)).alias("bucket"),
        )
        .groupBy("bucket")
        .agg(F.count("is_trusted").alias("trusted"), F.count("*").alias("corpus"))
        .filter(col("bucket").isNotNull())
        .collect()
    )
    trusted_fraction = sum(row.trusted for row in counts) / max(
        sum(row.corpus for row in counts), 1
    )
    log_ratios = [0] * n_buckets
    for bucket, trusted_count, corpus_count in counts:
        ratio = (trusted_count + smoothing) / (
            corpus_count * trusted_fraction + smoothing
        )
        log_ratios[bucket] = round(math.log(ratio) * _PARTS_PER_NAT)
    return NgramRatios(tuple(log_ratios))


def apply_quality_rules(
    docs: DataFrame,
    ratios: NgramRatios,
    min_score: float = -0.3,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics and the resulting ``kept`` flag. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars``: the word count and total word length in code points.
    - ``n_symbols``: characters among ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``base_failed``: too few words, or too high a fraction of repeated words.
    - ``log_ratio``: the score; near 0 or above for text like the trusted set, far below for junk.
    - ``kept``: not ``base_failed``, and a score of at least ``min_score`` (inclusive).

    Null text is treated as empty: all metrics are 0 and it fails. Long texts are not truncated.
    Rows are evaluated independently of their ids, so duplicates are preserved and empty input gives
    empty output. Existing columns with the output names are overwritten.
    """
    text = null_to_empty("text")

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _repeated_words(words),
        }
        count_columns = [
            count.cast("long").alias(name) for name, count in counts.items()
        ]
        return struct(*count_columns, ratios.score(text).alias("log_ratio"))

    def with_flags(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        n_repeats = metrics["n_repeat_words"]
        failed = (n_words < min_words) | (
            100 * n_repeats > max_repeat_percent * n_words
        )
        kept = ~failed & (metrics["log_ratio"] >= min_score)
        return metrics.withField("base_failed", failed).withField("kept", kept)

    return with_struct_fields(
        docs, let(let(split_words(text), compute_metrics), with_flags)
    )


def _tokens(text: Column | str) -> Column:
    return split_on_spaces(
        regexp_replace(null_to_empty(text), _SEPARATOR_PATTERN, " $0 ")
    )


def _hash_bucket(n_buckets: int, *ngram: Column) -> Column:
    return pmod(F.hash(*ngram), lit(n_buckets))


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD))
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _drop_first(values: Column, count: int = 1) -> Column:
    return F.slice(values, count + 1, size(values))


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigrams are sorted by a short hash first; only the few that share a hash are compared by text.
    """

    def pack_hash_and_start(trigram_hash: Column, start: Column) -> Column:
        return shiftleft(trigram_hash, 32).bitwiseOR(start)

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFF_FFFF).cast("int")
        trigram = concat_ws(
            " ", words[start], get(words, start + 1), get(words, start + 2)
        )
        return struct(trigram.alias("run"), start.alias("start"))

    # The last two trigrams are incomplete, so their text never matches another trigram.
    bigram_hashes = zip_with(words, _drop_first(words), lambda a, b: xxhash64(a, b))
    hashes = zip_with(
        bigram_hashes, _drop_first(words, 2), lambda ab, c: xxhash64(ab, c)
    )
    candidates = _filter_duplicate_keys(
        transform(hashes, pack_hash_and_start), lambda value: shiftright(value, 32)
    )
    repeated = _filter_duplicate_keys(
        transform(array_distinct(candidates), unpack_trigram),
        lambda value: value["run"],
    )
    covered_positions = flatten(
        transform(repeated["start"], lambda i: array(i, i + 1, i + 2))
    )
    return size(array_distinct(covered_positions))


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once.

    The key must be a prefix of the values' sort order. Some values may be returned twice.
    """

    def match_adjacent(sorted_values: Column) -> Column:
        return zip_with(
            sorted_values,
            _drop_first(sorted_values),
            lambda a, b: when(key(a) == key(b), array(a, b)),
        )

    return flatten(array_compact(let(sort_array(values), match_adjacent)))
