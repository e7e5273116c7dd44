"""Tokenize batches of text into flat NumPy arrays for operators that hash word sequences."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from ratebook.llm.columns import WHITESPACE

# Bytes of text processed per chunk. The working arrays use about 30 times as much memory.
_CHUNK_BYTES = 512 << 10
_SPACE = ord(" ")
# Base of the polynomial hash. It is odd, so it has an inverse modulo 2^64.
_BASE = 0xD1B54A32D192ED03
_INVERSE = pow(_BASE, -1, 1 << 64)
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def build_tokenizer_table(separators: bytes) -> bytes:
    """Build a table for :meth:`Words.of` that lowercases A-Z and splits on ASCII ``separators``."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(separators + upper, b" " * len(separators) + lower)


WHITESPACE_TOKENIZER_TABLE = build_tokenizer_table(WHITESPACE.encode())


def chunk_slices(column: pa.Array) -> list[slice]:
    """Split a text or numeric list column into non-empty row slices of bounded byte size."""
    is_list = pa.types.is_nested(column.type)
    sizes = (
        pc.multiply(pc.list_value_length(column), 8)
        if is_list
        else pc.binary_length(column)
    )
    chunk_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // _CHUNK_BYTES
    _, starts, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
    return [
        slice(start, start + count)
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying :func:`chunk_slices` to the ``by`` column."""
    return (
        batch[row_slice] for batch in batches for row_slice in chunk_slices(batch[by])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Group flat values into an Arrow list array with the given list sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as flat arrays."""

    data: np.ndarray
    """The original UTF-8 bytes of all texts, concatenated."""
    text_bounds: np.ndarray
    """Text ``t`` is ``data[text_bounds[t]:text_bounds[t + 1]]``."""
    bounds: np.ndarray
    """Text ``t`` covers word indices ``bounds[t]`` to ``bounds[t + 1]`` (exclusive)."""
    starts: np.ndarray
    ends: np.ndarray
    """Word ``w`` is ``data[starts[w]:ends[w]]``."""
    lowered: np.ndarray
    """``data`` with A-Z lowercased and separators replaced by spaces."""
    hashes: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, tokenizer_table: bytes = WHITESPACE_TOKENIZER_TABLE
    ) -> "Words":
        """Tokenize texts with a :func:`build_tokenizer_table` table. Null texts have no words."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, content = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        raw = bytes(content[offsets[0] : offsets[-1]]) if content else b""
        text_bounds = offsets - offsets[0]

        lowered = np.frombuffer(raw.translate(tokenizer_table), np.uint8)
        in_word = lowered != _SPACE
        continues_word = np.zeros(len(raw) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data=np.frombuffer(raw, np.uint8),
            text_bounds=text_bounds,
            bounds=np.searchsorted(starts, text_bounds),
            starts=starts,
            ends=ends,
            lowered=lowered,
            hashes=_hash_words(lowered, starts, ends - starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def run_hashes(
        self, first_idx: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Compute a position-independent 64-bit rolling hash of each word sequence."""
        powers = np.cumprod(np.full(len(self.hashes), _BASE, np.uint64))
        inverses = np.cumprod(np.full(len(self.hashes), _INVERSE, np.uint64))
        sums = np.insert(np.cumsum(self.hashes * powers), 0, 0)
        return mix64(
            (sums[first_idx + lengths] - sums[first_idx]) * inverses[first_idx]
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word and length of each sliding window of ``width`` words.

        A text with at least one word but fewer than ``width`` yields a single shorter window.
        """
        counts = self.counts
        text_idx, positions = enumerate_runs(np.maximum(counts - width + 1, counts > 0))
        return (
            text_idx,
            self.bounds[text_idx] + positions,
            np.minimum(counts, width)[text_idx],
        )

    def runs(self, first_idx: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return each word sequence as a list of lowercased binary tokens."""
        run_idx, positions = enumerate_runs(lengths)
        word_idx = first_idx[run_idx] + positions
        sizes = self.ends[word_idx] - self.starts[word_idx]
        token_idx, byte_offsets = enumerate_runs(sizes)
        content = self.lowered[self.starts[word_idx][token_idx] + byte_offsets]
        buffers = [None, pa.py_buffer(sizes_to_offsets(sizes)), pa.py_buffer(content)]
        tokens = pa.Array.from_buffers(pa.large_binary(), len(word_idx), buffers)
        return to_list_array(tokens.cast(pa.binary()), lengths)


def _hash_words(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each word. Nearly all fit in 16 bytes and are read as one or two 64-bit integers."""
    padded = data.tobytes() + bytes(8)
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)

    def read_uint64(offsets: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        return uint64_view[offsets] & _PREFIX_BYTE_MASKS[np.minimum(n_bytes, 8)]

    hashes = mix64(
        read_uint64(starts, sizes) + sizes.view(np.uint64) * np.uint64(_BASE)
    )
    over_8 = np.flatnonzero(sizes > 8)
    hashes[over_8] = mix64(
        hashes[over_8] ^ read_uint64(starts[over_8] + 8, sizes[over_8] - 8)
    )
    over_16 = np.flatnonzero(sizes > 16)
    extents = zip(starts[over_16].tolist(), sizes[over_16].tolist())
    hashes[over_16] = [
        xxh3_64_intdigest(padded[start : start + size]) for start, size in extents
    ]
    return hashes
