"""Score documents by a model of labelled quality whose every term can be read off a table.

The model sees only the statistics in ``FEATURES``, taken from the whole text. It is fitted on a
bounded number of labelled documents, and scoring is a map that adds up table lookups.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, xxhash64

from ratebook.llm.additive_model import AdditiveModel
from ratebook.llm.words import Words, to_list_array, chunk_slices, enumerate_runs

_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "symbols": b"#$%&*+<=>@\\^_`{|}~",
    "exclamations": b"!?",
    "full_stops": b".",
    "commas": b",;:",
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}
_SHORT_WORD_BYTES = 3
# The first are shares of the bytes, the last five shares of the words.
FEATURES = (
    *_CHARACTER_CLASSES,
    "log_words",
    "mean_word_bytes",
    "short_words",
    "distinct_words",
    "commonest_word",
    "stuttered_words",
    "repeated_runs",
)


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` for each text; all are 0 for a null or empty one."""
    parts = [_compute_features(Words.of(texts[rows])) for rows in chunk_slices(texts)]
    return np.concatenate([np.empty((0, len(FEATURES))), *parts])


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 100_000
) -> AdditiveModel:
    """Learn the ``quality`` (0 or 1) that ``labels`` gives by ``doc_id``.

    At most ``max_labelled`` labelled documents are used, picked by hash. Only their ids are
    broadcast and only their features collected. Labels that are null or have no document are
    ignored, and differing labels of one id count as their mean. Without any, every score is 0.5.
    """
    by_hash = xxhash64("doc_id"), "doc_id"
    picked = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .orderBy(*by_hash)
        .limit(max_labelled)
    )

    @arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            text_features(texts).ravel(), np.full(len(texts), len(FEATURES))
        )

    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(picked), "doc_id")
        .select("doc_id", "label", features("text").alias("features"))
        .orderBy(*by_hash, "features")
        .limit(max_labelled)
        .toArrow()
    )
    rows = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return AdditiveModel.fit(rows, examples["label"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability of label 1, which depends on nothing but the row's text.

    A null text scores as the empty one, and long texts are read whole. Rows are scored one by one,
    so equal texts tie, repeated rows stay repeated and an empty table stays empty. An input column
    named ``score`` is replaced.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(model.predict(text_features(texts))) for texts in batches)

    return docs.withColumn("score", score("text"))


def _compute_features(words: Words) -> np.ndarray:
    n_texts, n_words = len(words.counts), words.counts
    owners, places = enumerate_runs(n_words)

    def per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(owners, values, n_texts) / np.maximum(n_words, 1)

    def tally(hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text and count of each distinct pair of text and hash."""
        keys, counts = np.unique(
            texts << 32 | (hashes >> 32).view(np.int64), return_counts=True
        )
        return keys >> 32, counts

    class_of_byte = np.zeros(256, np.uint8)
    for number, members in enumerate(_CHARACTER_CLASSES.values(), 1):
        class_of_byte[list(members)] = number
    classes = np.frombuffer(
        words.data.tobytes().translate(class_of_byte.tobytes()), np.uint8
    )
    n_bytes = np.maximum(np.diff(words.text_bounds), 1)
    byte_shares = [
        np.diff(np.searchsorted(np.flatnonzero(classes == number), words.text_bounds))
        / n_bytes
        for number in range(1, len(_CHARACTER_CLASSES) + 1)
    ]

    word_texts, word_counts = tally(words.hashes, owners)
    commonest = np.zeros(n_texts, np.int64)
    np.maximum.at(commonest, word_texts, word_counts)
    texts, firsts, lengths = words.windows(3)
    run_texts, run_counts = tally(words.run_hashes(firsts, lengths), texts)
    word_bytes = words.ends - words.starts
    return np.column_stack(
        [
            *byte_shares,
            np.log1p(n_words),
            per_word(word_bytes),
            per_word(word_bytes <= _SHORT_WORD_BYTES),
            np.bincount(word_texts, minlength=n_texts) / np.maximum(n_words, 1),
            commonest / np.maximum(n_words, 1),
            per_word((words.hashes == np.roll(words.hashes, 1)) & (places > 0)),
            np.bincount(run_texts, run_counts - 1, n_texts) / np.maximum(n_words, 1),
        ]
    )
