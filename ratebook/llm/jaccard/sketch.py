"""Parity sketches of shingle sets, and the join keys used to match similar sketches.

Each token flips one bit of a sketch. Tokens that two sets share cancel out, so the Hamming distance
between two sketches is at most the size of the sets' symmetric difference.

Sets with similarity ``t`` differ in at most ``d = n (1 - t) / t`` tokens, where ``n`` is the
smaller size. A sketch is split into more than ``d`` blocks, so by the pigeonhole principle at least
one block has none of those tokens and is identical in both. The sketch width depends on the smaller
set's size *band*, ``floor(log2(size))``. Each set is sketched for its own band and for every lower
band that could contain a match.

A block's key is the XOR of its tokens' full hashes, because the block's few bits would collide by
chance. Empty blocks also match between unrelated sets, so they get keys only in sketches with at
most ``d`` non-empty blocks. If two similar sets share no non-empty block, both meet that condition.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from ratebook.llm.words import (
    Words,
    to_list_array,
    sizes_to_offsets,
    enumerate_runs,
    mix64,
)

_BLOCK_BITS = 16
_BLOCKS_PER_WORD = 64 // _BLOCK_BITS
# Allocating more blocks than the minimum lets a set skip its most frequent keys.
_BLOCKS_PER_DIFFERENCE = 1.5
_EXTRA_BLOCKS = 16


@dataclass(frozen=True)
class TokenSets:
    """Sorted sets of 64-bit tokens, concatenated into one flat array."""

    tokens: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_words: int) -> "TokenSets":
        """Build the set of distinct shingle hashes for each text."""
        words = Words.of(texts)
        text_indices, starts, lengths = words.windows(shingle_words)
        tokens = words.run_hashes(starts, lengths)
        for start, stop in pairwise(sizes_to_offsets(np.bincount(text_indices))):
            tokens[start:stop].sort()
        is_distinct = np.ones(len(tokens), bool)
        is_distinct[1:] = (tokens[1:] != tokens[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return cls(
            tokens[is_distinct],
            np.bincount(text_indices[is_distinct], minlength=len(texts)),
        )

    @classmethod
    def of_lists(cls, token_lists: pa.ListArray) -> "TokenSets":
        """Build token sets from an Arrow list array; the inverse of :meth:`lists`."""
        sizes = pc.list_value_length(token_lists).to_numpy().astype(np.int64)
        return cls(token_lists.flatten().to_numpy().view(np.uint64), sizes)

    def lists(self) -> pa.ListArray:
        """Return the sets as an Arrow list array for use as a Spark column."""
        return to_list_array(self.tokens.view(np.int64), self.sizes)

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit hash of each set."""
        return [
            xxh3_128_digest(self.tokens[start:stop])
            for start, stop in pairwise(sizes_to_offsets(self.sizes))
        ]


class Sketches:
    """Parity sketches for finding sets with a Jaccard similarity of at least ``min_percent`` percent.

    A set has one sketch per band it participates in, and none if it is empty. For each sketch,
    ``owners`` holds the set index, ``bands`` the size band, and ``spare`` the number of keys that
    can safely be skipped, because any similar set in that band shares more keys than that.
    """

    def __init__(self, sets: TokenSets, min_percent: int):
        def max_difference(sizes: np.ndarray) -> np.ndarray:
            return sizes * (100 - min_percent) // min_percent

        min_band = _size_band(-(-sets.sizes * min_percent // 100))
        max_band = _size_band(sets.sizes)
        self.owners, band_offsets = enumerate_runs(
            (max_band - min_band + 1) * (sets.sizes > 0)
        )
        self.bands, sizes = (
            min_band[self.owners] + band_offsets,
            sets.sizes[self.owners],
        )
        band_max_size = (2 << self.bands) - 1
        target_blocks = (
            _BLOCKS_PER_DIFFERENCE * max_difference(band_max_size) + _EXTRA_BLOCKS
        )
        self._n_blocks = (
            np.ceil(target_blocks / _BLOCKS_PER_WORD).astype(np.int64)
            * _BLOCKS_PER_WORD
        )
        self._first_block = sizes_to_offsets(self._n_blocks)

        index_shift = (
            sizes_to_offsets(sets.sizes)[self.owners] - sizes_to_offsets(sizes)[:-1]
        )
        self._tokens = sets.tokens[
            np.arange(sizes.sum()) + np.repeat(index_shift, sizes)
        ]
        # The high bits determine the block index, so sorted tokens are already in block order.
        block_indices = (self._tokens >> 32).view(np.int64) * np.repeat(
            self._n_blocks, sizes
        ) >> 32
        block_indices += np.repeat(self._first_block[:-1], sizes)
        self._first_token = np.flatnonzero(np.diff(block_indices, prepend=-1) > 0)
        self._filled = block_indices[self._first_token]

        self._n_filled = np.diff(np.searchsorted(self._filled, self._first_block))
        min_shared_blocks = self._n_filled - max_difference(
            np.minimum(sizes, band_max_size)
        )
        self._is_sparse = min_shared_blocks <= 0
        self.spare = np.maximum(min_shared_blocks - 1, 0)

    def bits(self) -> pa.ListArray:
        """Return each sketch as a list of 64-bit words."""
        blocks = self._xor_by_block(np.uint64(1) << self._tokens % _BLOCK_BITS).astype(
            np.uint16
        )
        return to_list_array(blocks.view(np.int64), self._n_blocks // _BLOCKS_PER_WORD)

    def keys(self) -> pa.ListArray:
        """Return each sketch's join keys, hashed from each block's tokens, band and index."""
        has_key = np.repeat(self._is_sparse, self._n_blocks)
        has_key[self._filled] = True
        keyed_blocks = np.flatnonzero(has_key)
        n_keys = np.where(self._is_sparse, self._n_blocks, self._n_filled)
        band_and_block = keyed_blocks + np.repeat(
            (self.bands << 40) - self._first_block[:-1], n_keys
        )
        keys = mix64(
            self._xor_by_block(self._tokens)[keyed_blocks]
            ^ band_and_block.view(np.uint64)
        )
        return to_list_array(keys.view(np.int64), n_keys)

    def _xor_by_block(self, token_values: np.ndarray) -> np.ndarray:
        blocks = np.zeros(self._first_block[-1], np.uint64)
        blocks[self._filled] = np.bitwise_xor.reduceat(token_values, self._first_token)
        return blocks


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1
