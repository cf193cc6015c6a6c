"""Batched unigram segmentation (Kudo, 2018) that computes the forward score once per shared prefix."""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cdcmart.llm.texts import counts_to_offsets, concat_ranges, find_run_boundaries

# Log-probability penalty for a byte-fallback token relative to the rarest piece, in nats.
BYTE_PENALTY = 10.0

# Costs are quantized to multiples of this unit so that sums and tie comparisons are exact.
COST_UNIT = 2.0**-20


class Trie:
    """A trie of distinct, non-empty byte strings. Nodes are numbered in breadth-first order, with the root at 0.

    Each node has a `parent`, a `label` and a `depth`. String i ends at node `terminals[i]`.
    """

    def __init__(self, strings: pa.Array) -> None:
        order = pc.sort_indices(strings).to_numpy()
        sorted_strings = strings.cast(pa.large_binary()).take(order)
        lengths = pc.binary_length(sorted_strings).to_numpy()
        starts = counts_to_offsets(lengths)[:-1]
        data = np.frombuffer(sorted_strings.buffers()[2], np.uint8)
        n = len(strings)

        # Each sorted string adds one node per byte after its longest common prefix (LCP) with the previous string.
        lcp = np.zeros(n, np.int64)
        matching = np.arange(1, n)
        while (matching := matching[lcp[matching] < lengths[matching - 1]]).size:
            depth = lcp[matching]
            matching = matching[
                data[starts[matching] + depth] == data[starts[matching - 1] + depth]
            ]
            lcp[matching] += 1
        string_indices = np.repeat(np.arange(n), lengths - lcp)
        keys = np.append(
            0, np.sort(concat_ranges(lcp + 1, lengths - lcp) * n + string_indices)
        )

        self.depth = keys // n
        self.label = data[starts[keys - self.depth * n] + self.depth - 1]
        self.parent = keys.searchsorted(keys - n, "right") - 1
        self.terminals = np.empty(n, np.int64)
        terminal_nodes = np.flatnonzero(self.depth == lengths[keys - self.depth * n])
        self.terminals[order[keys[terminal_nodes] % n]] = terminal_nodes


class Vocabulary:
    """Pieces and their log probabilities, with a fallback token for each byte that is not already a piece."""

    def __init__(self, log_probabilities: Mapping[str, float]) -> None:
        fallback_score = min(log_probabilities.values(), default=0.0) - BYTE_PENALTY
        scores = {bytes([value]): fallback_score for value in range(256)}
        scores |= {
            piece.encode(): score for piece, score in log_probabilities.items() if piece
        }
        reversed_trie = Trie(pa.array([piece[::-1] for piece in scores]))
        self._edges = pd.Index(reversed_trie.parent * 256 + reversed_trie.label)
        self._costs = np.full(len(self._edges), np.inf)
        self._costs[reversed_trie.terminals] = np.rint(
            -np.array(list(scores.values())) / COST_UNIT
        )

    def count_tokens(self, words: pa.Array) -> np.ndarray:
        """Count the tokens in the Viterbi segmentation of each distinct word, breaking ties by fewest tokens."""
        trie = Trie(words)
        end_nodes, start_nodes, costs = self._lattice(trie)
        # Store each prefix's (cost, token count) as a complex number, which NumPy compares lexicographically.
        best_costs = np.zeros(len(trie.depth), complex)
        arc_weights = costs + 1j
        arc_offsets = find_run_boundaries(end_nodes)
        for start, end in pairwise(find_run_boundaries(trie.depth[1:]).tolist()):
            level_arcs = slice(arc_offsets[start], arc_offsets[end])
            candidates = best_costs[start_nodes[level_arcs]] + arc_weights[level_arcs]
            best_costs[start + 1 : end + 1] = np.minimum.reduceat(
                candidates, arc_offsets[start:end] - level_arcs.start
            )
        return best_costs[trie.terminals].imag.astype(np.int64)

    def _lattice(self, trie: Trie) -> list[np.ndarray]:
        """Return the end node, start node and cost of every trie path that matches a piece, sorted by end node."""
        arcs = []
        end_nodes = start_nodes = np.arange(1, len(trie.depth))
        states = np.zeros(len(end_nodes), np.int64)
        while len(end_nodes):
            states = self._edges.get_indexer(states * 256 + trie.label[start_nodes])
            start_nodes = trie.parent[start_nodes]
            matched = np.flatnonzero((states >= 0) & np.isfinite(self._costs[states]))
            arcs.append(
                (end_nodes[matched], start_nodes[matched], self._costs[states[matched]])
            )
            active = np.flatnonzero((states >= 0) & (start_nodes > 0))
            end_nodes = end_nodes[active]
            start_nodes = start_nodes[active]
            states = states[active]
        columns = [np.concatenate(column) for column in zip(*arcs)]
        order = np.argsort(columns[0], kind="stable")
        return [column[order] for column in columns]
