"""Detect and redact email addresses, IP addresses, card numbers and phone numbers.

Spans that match a strict pattern and pass validation are always accepted. Loose patterns generate
many more candidates, which may overlap. Boosted trees score each candidate on its format and
context, and it is accepted if it meets the threshold for its kind, calibrated on held-out examples.

Detection and redaction run as a single map over the rows, using only built-in Spark functions.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from ratebook.functions.binding import let
from ratebook.llm.columns import null_to_empty, prefix_scan
from ratebook.llm.documents import with_struct_fields
from ratebook.llm.pii.features import span_features
from ratebook.llm.pii.spans import KINDS, find_spans
from ratebook.llm.pii.trees import BoostedTrees

_HOLDOUT_MODULUS = 4
# Minimum intersection over union with an annotated span of the same kind for a positive label.
_MIN_OVERLAP = 0.7


@dataclass(frozen=True)
class Detector:
    """A boosted tree model with a log-odds acceptance threshold for each kind of PII."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    def accepts(self, span: Column) -> Column:
        """Return whether a candidate span is classified as PII."""
        thresholds = array(*(lit(self.thresholds[kind]) for kind in KINDS))
        return self.trees.log_odds(span_features(span)) >= thresholds[_kind_index(span)]


def fit_detector(
    annotated: DataFrame, miss_cost: float = 2.0, max_candidates: int = 20_000
) -> Detector:
    """Fit a detector on ``text`` and its ground-truth ``spans`` (``kind``, ``start``, ``end``).

    At most ``max_candidates`` candidates, sampled by hash, are collected. The trees are trained on
    candidates from three quarters of the texts. The rest are held out to choose the minimum-cost
    threshold for each kind, where a false negative costs ``miss_cost`` false positives. A kind with
    no positive candidate in the holdout set is never accepted.
    """

    def is_positive(candidate: Column) -> Column:
        def matches(truth: Column) -> Column:
            starts = (candidate["start"], truth["start"])
            ends = (candidate["end"], truth["end"])
            intersection = least(*ends) - greatest(*starts)
            union = greatest(*ends) - least(*starts)
            return (candidate["kind"] == truth["kind"]) & (
                intersection >= _MIN_OVERLAP * union
            )

        return coalesce(exists("spans", matches), lit(False))

    candidate = col("proposal")
    rows = (
        annotated.select(
            "spans",
            xxhash64("text").alias("draw"),
            explode(find_spans(null_to_empty("text"))["proposed"]).alias("proposal"),
        )
        .select(
            "draw",
            span_features(candidate).alias("features"),
            is_positive(candidate).alias("label"),
        )
        .orderBy("draw", "features", "label")
        .limit(max_candidates)
        .collect()
    )
    if not rows:
        return Detector(BoostedTrees(()), dict.fromkeys(KINDS, np.inf))

    text_hashes, features, labels = map(np.array, zip(*rows))
    held_out = text_hashes % _HOLDOUT_MODULUS == 0
    trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
    scores = trees.predict(features)
    # The leading features are a one-hot encoding of the kind.
    kind_masks = {
        kind: held_out & (features[:, index] == 1) for index, kind in enumerate(KINDS)
    }
    thresholds = {
        kind: _min_cost_threshold(scores[mask], labels[mask], miss_cost)
        for kind, mask in kind_masks.items()
    }
    return Detector(trees, thresholds)


def detect_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add ``certain_spans`` (validated matches) and ``spans`` (those plus accepted candidates).

    Both are arrays of ``kind``, ``start`` and exclusive ``end`` as 0-based code point offsets,
    sorted by kind (email, ip, card, phone) and start. A candidate contained in another span is
    dropped; if two have the same offsets, the earlier kind is kept.

    Null or empty text has no spans, and long texts are not truncated. Rows are processed
    independently of their ids, so duplicates are preserved and empty input gives empty output.
    Existing columns with the output names are overwritten.
    """

    def select_spans(matches: Column) -> Column:
        certain = matches["certain"]
        accepted = F.filter(matches["proposed"], detector.accepts)
        return struct(
            transform(certain, _span_struct).alias("certain_spans"),
            _add_uncovered_spans(certain, accepted).alias("spans"),
        )

    return with_struct_fields(
        docs, let(find_spans(null_to_empty("text")), select_spans)
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with its kind in brackets; overlapping spans share one placeholder."""

    def replace_spans(sorted_spans: Column) -> Column:
        def build_text(ends: Column) -> Column:
            def build_segment(span: Column, i: Column) -> Column:
                prefix = substring(text, ends[i] + 1, span["start"] - ends[i])
                return when(span["start"] >= ends[i], concat(prefix, span["mark"]))

            suffix = substr(text, element_at(ends, -1) + 1)
            return concat(concat_ws("", transform(sorted_spans, build_segment)), suffix)

        return let(_running_max_ends(sorted_spans), build_text)

    def with_placeholder(span: Column) -> Column:
        placeholder = concat(lit("["), span["kind"], lit("]"))
        return struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            placeholder.alias("mark"),
        )

    return let(sort_array(transform(spans, with_placeholder)), replace_spans)


def _min_cost_threshold(
    scores: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    if not labels.any():
        return np.inf
    unique_scores, score_indices = np.unique(scores, return_inverse=True)
    thresholds = np.concatenate(
        ([unique_scores[0] - 1], (unique_scores[:-1] + unique_scores[1:]) / 2, [np.inf])
    )
    rejection_costs = np.bincount(score_indices, np.where(labels, miss_cost, -1.0))
    return float(thresholds[np.argmin(np.cumsum(np.insert(rejection_costs, 0, 0)))])


def _kind_index(span: Column) -> Column:
    return (array_position(lit(list(KINDS)), span["kind"]) - 1).cast("int")


def _span_struct(span: Column) -> Column:
    return struct(*(span[name].alias(name) for name in ("kind", "start", "end")))


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum."""
    return concat(array(lit(0)), prefix_scan(spans["end"], greatest))


def _sort_spans(spans: Column, *keys: Callable[[Column], Column]) -> Column:
    def with_sort_key(span: Column) -> Column:
        return struct(
            array(*(key(span) for key in keys)).alias("key"), span.alias("span")
        )

    return sort_array(transform(spans, with_sort_key))["span"]


def _add_uncovered_spans(certain: Column, accepted: Column) -> Column:
    """Return the certain spans plus the accepted candidates not contained in another span."""

    def flag_spans(spans: Column, is_candidate: int) -> Column:
        return transform(
            spans,
            lambda span: _span_struct(span).withField("proposal", lit(is_candidate)),
        )

    def drop_covered(sorted_spans: Column) -> Column:
        def filter_spans(ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: (span["proposal"] == 0) | (span["end"] > ends[i]),
            )

        return let(_running_max_ends(sorted_spans), filter_spans)

    outermost_first = _sort_spans(
        concat(flag_spans(certain, 0), flag_spans(accepted, 1)),
        lambda span: span["start"],
        lambda span: -span["end"],
        lambda span: span["proposal"],
        _kind_index,
    )
    spans = transform(let(outermost_first, drop_covered), _span_struct)
    return _sort_spans(spans, _kind_index, lambda span: span["start"])
