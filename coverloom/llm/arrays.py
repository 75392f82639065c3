"""Vectorised NumPy helpers for Arrow text batches: byte buffers, word tokenisation and rolling hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target text size per batch, small enough for the derived arrays to stay in the CPU cache.
BATCH_BYTES = 2**18

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    target_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about ``target_bytes`` of ``column``. Long texts stay whole."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            [*run_starts(lengths_to_offsets(sizes)[:-1] // target_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)


def concatenated(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their n + 1 boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mixing function."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable, covered: int = 1
) -> np.ndarray:
    """Reduce every sliding window of ``width`` positions, where each input value already spans ``covered`` positions.

    The window size doubles at each step. The last step may combine overlapping windows.
    """
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return (left ^ (left >> 29)) * _GOLDEN_GAMMA + right


def build_normalisation_table(separators: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that lowercases ASCII letters and maps ``separators`` to spaces."""
    separators = set(separators)
    return bytes(
        ord(" ") if byte in separators else byte for byte in bytes(range(256)).lower()
    )


class TokenizedTexts:
    """A batch of texts split into words, indexed across the batch: text ``i`` spans words ``first[i]:first[i + 1]``."""

    def __init__(self, texts: pa.Array, table: bytes):
        data, offsets = concatenated(texts)
        self._folded = np.insert(data, offsets, ord(" ")).tobytes().translate(table)
        in_word = np.frombuffer(self._folded, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self.first = np.searchsorted(self._starts, offsets + np.arange(len(offsets)))
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its 8-byte chunks."""
        n_chunks = (self._ends - self._starts + 7) >> 3
        offsets = np.repeat(self._starts, n_chunks) + 8 * concat_ranges(0, n_chunks)
        remaining = np.repeat(self._ends, n_chunks) - offsets
        chunks = (
            uint64_windows(np.frombuffer(self._folded, np.uint8))[offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return np.add.reduceat(
            mix64(chunks + remaining.view(np.uint64) * _GOLDEN_GAMMA),
            lengths_to_offsets(n_chunks)[:-1],
        )

    def phrases(self, start_indices: np.ndarray, n_words: int) -> list[bytes]:
        """Return the n-gram of ``n_words`` words at each of ``start_indices``, joined by single spaces."""
        spans = zip(
            self._starts[start_indices].tolist(),
            self._ends[start_indices + n_words - 1].tolist(),
        )
        return [b" ".join(self._folded[start:end].split()) for start, end in spans]
