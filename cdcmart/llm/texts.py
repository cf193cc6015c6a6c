"""Vectorized text tokenization and hashing for use inside a Spark task."""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Target chunk size in bytes. Chunking bounds worker memory regardless of Spark's batch size.
CHUNK_BYTES = 1 << 19

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
_LONG_WORD_BYTES = 4 * _LANE_BYTES


def _build_byte_class_table(pattern: bytes) -> bytes:
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


# Lookup tables of word bytes: anything but ASCII whitespace, or only digits, lowercase letters and non-ASCII bytes.
NON_SPACE = _build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_class_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


def iter_utf8_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield chunks of UTF-8 texts in order, with nulls as empty. A chunk exceeds `chunk_bytes` by at most one text."""
    encoded = texts.cast(pa.large_binary())
    sizes = pc.binary_length(encoded).fill_null(0).to_numpy()
    for start, end in pairwise(
        find_run_boundaries((np.cumsum(sizes) - sizes) // chunk_bytes)
    ):
        yield [text or b"" for text in encoded[start:end].to_pylist()]


class TokenizedTexts:
    """A batch of texts split into words, with ASCII letters lowercased.

    Word i is `data[starts[i]:ends[i]]`. Text t starts at `origins[t]` and contains words `bounds[t]:bounds[t + 1]`.
    """

    def __init__(self, texts: list[bytes], alphabet: bytes = NON_SPACE) -> None:
        self.data = b" ".join([b"", *texts, b" " * _LANE_BYTES]).lower()
        is_word_byte = np.frombuffer(self.data.translate(alphabet), bool)
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        lanes = _sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        first_lanes = lanes[self.starts] & _LANE_MASKS[np.minimum(lengths, _LANE_BYTES)]
        hashes = mix64(first_lanes ^ lengths.view(np.uint64) * _MULTIPLIERS[0])
        pending = np.flatnonzero(lengths > _LANE_BYTES)
        for offset in range(_LANE_BYTES, _LONG_WORD_BYTES, _LANE_BYTES):
            lane = (
                lanes[self.starts[pending] + offset]
                & _LANE_MASKS[np.minimum(lengths[pending] - offset, _LANE_BYTES)]
            )
            hashes[pending] = mix64(hashes[pending] ^ lane)
            pending = pending[lengths[pending] > offset + _LANE_BYTES]
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(self.data[self.starts[i] : self.ends[i]])
            for i in pending
        ]
        return hashes

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word n-gram hashes and their count per text. A text with 1 to `n - 1` words yields one n-gram."""
        hashes = self.hashes()
        counts = np.maximum(self.counts - n + 1, np.minimum(self.counts, 1))
        ngram_hashes = np.resize(window_hashes(hashes, n), len(hashes))
        for text_idx in np.flatnonzero((0 < self.counts) & (self.counts < n)):
            start, end = self.bounds[text_idx : text_idx + 2]
            ngram_hashes[start] = window_hashes(hashes[start:end], end - start)[0]
        return ngram_hashes[concat_ranges(self.bounds[:-1], counts)], counts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def hash_family(size: int, seed: int) -> np.ndarray:
    """Generate odd 32-bit multipliers, each defining a permutation of well-mixed 32-bit hashes."""
    return (
        mix64(
            mix64(np.full(size, seed, np.uint64))
            + np.arange(1, size + 1, dtype=np.uint64)
        ).astype(np.uint32)
        | 1
    )


# Multipliers congruent to 3 modulo 8 lose the fewest bits on periodic input.
_MULTIPLIERS = mix64(np.arange(1, 65, dtype=np.uint64)) << 3 | 3


def window_hashes(hashes: np.ndarray, width: int, current_width: int = 1) -> np.ndarray:
    """Extend sliding-window hashes from `current_width` to `width` positions by repeated doubling."""
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = (
            hashes[:-step] * _MULTIPLIERS[int(current_width).bit_length()]
            + hashes[step:]
        )
        current_width += step
    return hashes


def byte_window_hashes(data: bytes, width: int) -> np.ndarray:
    """Hash each sliding window of `width` bytes. `data` must be at least `width` bytes long."""
    lane_width = min(width, _LANE_BYTES)
    lanes = (
        _sliding_uint64_view(data + bytes(_LANE_BYTES - lane_width))
        & _LANE_MASKS[lane_width]
    ) * _MULTIPLIERS[0]
    return window_hashes(lanes ^ lanes >> 32, width, lane_width)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 64-bit hashes. Packing the index into the low bits makes it several times faster."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    approx_order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    reordered = hashes[approx_order]
    return (
        approx_order
        if (reordered[:-1] <= reordered[1:]).all()
        else approx_order[np.argsort(reordered, kind="stable")]
    )


def unique_with_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique hashes and the inverse indices that reconstruct the input."""
    order = argsort_hashes(hashes)
    run_bounds = find_run_boundaries(sorted_hashes := hashes[order])
    inverse = np.empty(len(hashes), np.int64)
    inverse[order] = np.repeat(np.arange(len(run_bounds) - 1), np.diff(run_bounds))
    return sorted_hashes[run_bounds[:-1]], inverse


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + counts[i])`."""
    return np.repeat(starts - counts_to_offsets(counts)[:-1], counts) + np.arange(
        counts.sum()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of each 8-byte sliding window of `data` as a little-endian uint64."""
    return np.ndarray(len(data) - _LANE_BYTES + 1, "<u8", data, strides=(1,))
