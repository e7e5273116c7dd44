"""A bounded-size Bloom filter for dropping most non-matching rows before a join."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from ratebook.llm.words import mix64

_KEYS_PER_WORD = 2
# 2^22 words take 32 MB. Exceeding that capacity adds false positives but never false negatives.
_MIN_WORDS, _MAX_WORDS = 1 << 16, 1 << 22


def _word_indices_and_masks(
    keys: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each key to a word index and a mask with up to four bits set."""
    hashes = mix64(keys.view(np.uint64))
    bits = [np.uint64(1) << ((hashes >> shift) & 63) for shift in (40, 46, 52, 58)]
    return (hashes & (n_words - 1)).view(np.int64), bits[0] | bits[1] | bits[2] | bits[
        3
    ]


@dataclass(frozen=True)
class BitFilter:
    """A broadcast Bloom filter over 64-bit keys. Lookups may return false positives."""

    words: Broadcast

    @classmethod
    def of(cls, df: DataFrame, key_col: str) -> "BitFilter":
        """Build a filter from an integer column of a materialized DataFrame."""
        target_words = 1 << (df.count() // _KEYS_PER_WORD).bit_length()
        n_words = min(max(target_words, _MIN_WORDS), _MAX_WORDS)

        def compute_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                indices, masks = _word_indices_and_masks(
                    batch[key_col].to_numpy(), n_words
                )
                yield pa.record_batch({"place": indices, "bits": masks.view(np.int64)})

        word_masks = (
            df.select(key_col)
            .mapInArrow(compute_masks, "place long, bits long")
            .groupBy("place")
            .agg(bit_or("bits").alias("bits"))
            .toArrow()
        )
        words = np.zeros(n_words, np.uint64)
        words[word_masks["place"].to_numpy()] = (
            word_masks["bits"].to_numpy().view(np.uint64)
        )
        return cls(df.sparkSession.sparkContext.broadcast(words))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership; False means the key is definitely absent."""
        words = self.words.value
        indices, masks = _word_indices_and_masks(keys, len(words))
        return words[indices] & masks == masks
