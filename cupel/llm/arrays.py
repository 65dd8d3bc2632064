"""Vectorized text operations on a single Arrow batch: chunking, word tokenization and 64-bit hashing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bounds worker memory, since intermediate arrays are tens of times larger than the input text.
BLOCK_BYTES = 2**20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


class Words(NamedTuple):
    """Words from multiple texts, split on ASCII whitespace and backed by one concatenated byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words from ``bounds[t]`` to ``bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold_case: bool = False) -> "Words":
        data, offsets = concat_text_bytes(texts, end=b"\n", fold_case=fold_case)
        word_boundaries = np.flatnonzero(np.diff(is_whitespace(data), prepend=True))
        starts = word_boundaries[0::2]
        ends = word_boundaries[1::2]
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return owners(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends)


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES, max_rows: int = 2**16
) -> Iterator[slice]:
    """Yield slices that divide ``texts`` into blocks of about ``block_bytes`` bytes, never splitting a text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + -(
        -block_bytes // max_rows
    )
    block_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // block_bytes
    for start, end in pairwise(
        [*np.flatnonzero(is_run_start(block_ids)).tolist(), len(texts)]
    ):
        yield slice(start, end)


def iter_row_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with about ``block_bytes`` bytes of ``text`` and at most 65,536 rows."""
    for batch in batches:
        for row_slice in iter_text_blocks(batch["text"], block_bytes):
            yield batch[row_slice]
    # Workers are reused across tasks, so release pooled memory to make it available to later stages.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def concat_text_bytes(
    texts: pa.Array, end: bytes = b"", fold_case: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``texts``, each terminated by ``end``, and return the bytes and the offset of each text.

    Nulls are treated as empty. ``fold_case`` lowercases ASCII letters only.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if end:
        texts = pc.binary_join_element_wise(
            texts, pa.scalar(b"", texts.type), pa.scalar(end, texts.type)
        )
    _, offsets, values = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = memoryview(values or b"")[offsets[0] : offsets[-1]]
    return (
        np.frombuffer(bytes(data).lower() if fold_case else data, np.uint8),
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space and the control characters from tab to carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any of ``columns``. The first row is always true."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, processing it in 8-byte chunks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))

    def hash_chunks(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = end - start
        return mix64(
            (uint64_view[start] & _BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * _HASH_MULTIPLIER
        )

    hashes = hash_chunks(starts, ends)
    long_indices = np.flatnonzero(ends - starts > 8)
    tail_chunk_counts = (ends[long_indices] - starts[long_indices] - 1) // 8
    range_indices = np.repeat(long_indices, tail_chunk_counts)
    tail_hashes = hash_chunks(
        starts[range_indices] + 8 * concat_ranges(1, tail_chunk_counts),
        ends[range_indices],
    )
    hashes[long_indices] += np.add.reduceat(
        tail_hashes, counts_to_offsets(tail_chunk_counts)[:-1]
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a hash for each sliding window of ``ngram_size`` consecutive ``hashes``."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)
