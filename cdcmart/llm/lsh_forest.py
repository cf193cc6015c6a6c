"""MinHash LSH forest (Bawa, Condie and Ganesan, 2005): signatures and similarity search within a single task."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from cdcmart.llm.texts import hash_family, mix64, counts_to_offsets

_MAX_TREES = 63
_MAX_SHORTEST_PREFIX = 8
_LONGER_PREFIXES = 3
_MAX_CELLS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class LSHForest:
    """Matches documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    Each document has one path per tree: `depth` labels, one per MinHash value, packed into 64 bits with the first
    label most significant. Sorted paths form a prefix trie, and the XOR of two paths reveals their common prefix.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 24
    target_recall: float = 0.9999
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and self.shingle_words > 0
            and 0 < self.trees <= _MAX_TREES
        ):
            raise ValueError(
                f"need a threshold in (0, 1], shingles of some words and 1 to {_MAX_TREES} trees"
            )
        if self.chance_to_meet(self.threshold, 1) < self.target_recall:
            raise ValueError(
                "too few trees to reach the target recall at this threshold"
            )

    def chance_to_meet(
        self, similarity: float | np.ndarray, prefix_len: int
    ) -> float | np.ndarray:
        """Return the probability that a pair with this similarity collides on `prefix_len` labels in any tree."""
        return 1 - (1 - similarity**prefix_len) ** self.trees

    @property
    def shortest_prefix(self) -> int:
        """The minimum prefix length to search, at which even pairs exactly at the threshold reach the target recall."""
        lengths = range(1, _MAX_SHORTEST_PREFIX + 1)
        return max(
            length
            for length in lengths
            if self.chance_to_meet(self.threshold, length) >= self.target_recall
        )

    @property
    def depth(self) -> int:
        return self.shortest_prefix + _LONGER_PREFIXES

    def bits_after(self, prefix_len: int) -> int:
        """Return the number of bits in a path after its first `prefix_len` labels."""
        return (self.depth - prefix_len) * (64 // self.depth)

    def paths(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute a row of paths per text from flattened shingle hashes and per-text counts; zeros if no shingles."""
        hashes = (mix64(shingles) >> 32).astype(np.uint32)
        offsets = counts_to_offsets(counts)[:-1][counts > 0]
        multipliers = hash_family(self.depth * self.trees, self.seed)
        minhashes = np.array(
            [
                np.minimum.reduceat(hashes * multiplier, offsets)
                for multiplier in multipliers
            ],
            np.uint64,
        )
        labels = (
            mix64(minhashes).reshape(self.depth, self.trees, len(offsets))
            >> 64 - 64 // self.depth
        )
        paths = np.zeros((len(counts), self.trees), np.uint64)
        paths[counts > 0] = sum(
            label << self.bits_after(prefix_len)
            for prefix_len, label in enumerate(labels, 1)
        ).T
        return paths

    def meetings(
        self, paths: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first tree where each pair of rows collides on the shortest prefix, and its minimum path XOR."""
        first_tree = np.zeros(len(left), np.int64)
        min_xor = np.zeros(len(left), np.uint64)
        xor_limit = 1 << self.bits_after(self.shortest_prefix)
        for chunk in _get_chunk_slices(len(left), self.trees):
            path_xor = paths.take(left[chunk], axis=0) ^ paths.take(
                right[chunk], axis=0
            )
            first_tree[chunk], min_xor[chunk] = (path_xor < xor_limit).argmax(
                axis=1
            ), path_xor.min(axis=1)
        return first_tree, min_xor

    def links(
        self,
        shingle_sets: "ShingleSets",
        left: np.ndarray,
        right: np.ndarray,
        min_xor: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of matching pairs, verifying by descending common prefix length until the target recall is met.

        To estimate recall, each match is weighted by the inverse of its collision probability at the current prefix
        length. One extra match exactly at the threshold is always assumed, so that finding few matches never stops
        the search early.
        """
        similarity = np.full(len(left), -1.0)
        for prefix_len in range(self.depth, self.shortest_prefix - 1, -1):
            candidates = np.flatnonzero(
                (min_xor >> self.bits_after(prefix_len) == 0) & (similarity < 0)
            )
            similarity[candidates] = shingle_sets.jaccard(
                left[candidates], right[candidates]
            )
            match_scores = np.append(
                similarity[similarity >= self.threshold], self.threshold
            )
            if (
                len(match_scores)
                >= self.target_recall
                * (1 / self.chance_to_meet(match_scores, prefix_len)).sum()
            ):
                break
        return similarity >= self.threshold


class ShingleSets:
    """Shingle sets encoded as bitsets over the shingles that occur in more than one set."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray) -> None:
        codes, _ = pd.factorize(shingles)
        is_shared = np.bincount(codes) > 1
        shared_mask = is_shared[codes]
        rows = np.repeat(np.arange(len(sizes)), sizes)[shared_mask]
        bits = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
        self._sizes = sizes
        self._bits = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
        np.add.at(
            self._bits.reshape(-1),
            rows * self._bits.shape[1] + bits // 64,
            1 << (bits % 64).view(np.uint64),
        )

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the exact Jaccard similarity for each pair of sets."""
        intersection_sizes = np.zeros(len(left), np.int64)
        for chunk in _get_chunk_slices(len(left), self._bits.shape[1]):
            intersection = self._bits.take(left[chunk], axis=0) & self._bits.take(
                right[chunk], axis=0
            )
            intersection_sizes[chunk] = np.bitwise_count(intersection).sum(axis=1)
        return intersection_sizes / (
            self._sizes[left] + self._sizes[right] - intersection_sizes
        )


def _get_chunk_slices(n_rows: int, width: int) -> list[slice]:
    chunk_size = _MAX_CELLS_PER_CHUNK // width + 1
    return [slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size)]
