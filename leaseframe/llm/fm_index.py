"""An FM-index (Ferragina and Manzini, 2000) that computes matching statistics by backward search.

Each query is scanned right to left. The suffix array interval of the current match is extended by one symbol using
rank queries on the wavelet tree. On a mismatch, the match is shortened to its parent in the suffix tree, which is
emulated with the LCP array (Ohlebusch, Gog and Kügel, 2010). The search is vectorized across queries.
"""

import numpy as np

from leaseframe.llm.arrays import lengths_to_offsets
from leaseframe.llm.wavelet import WaveletTree

_SEPARATOR = 0


class FMIndex:
    """An index over texts, each tagged with a document ID. Neither the texts nor their suffix array are stored.

    Text i is `symbols[offsets[i]:offsets[i + 1]]`, and every symbol from 0 to the maximum must occur.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray):
        text = np.insert(symbols + 1, offsets[1:], _SEPARATOR)
        lengths = np.diff(offsets) + 1
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text, int(lengths.max()))
        self._transform = WaveletTree(text[suffix_array - 1])
        self._first_rows = lengths_to_offsets(np.bincount(text))
        self._common = _MinSegmentTree(lcp)
        self._holders, doc_ranks = np.unique(doc_ids, return_inverse=True)
        self._holder_ranks = _MinSegmentTree(
            np.repeat(doc_ranks, lengths)[suffix_array]
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, query_doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of the query texts.

        Only indexed texts with a smaller document ID than the query's can match. Symbols that are missing from the
        index must be encoded as -1.
        """
        statistics = np.zeros(len(symbols), np.int64)
        rank_bounds = np.searchsorted(self._holders, query_doc_ids)
        queries = np.flatnonzero((rank_bounds > 0) & (np.diff(offsets) > 0))
        positions = offsets[queries + 1] - 1
        match_lengths = np.zeros(len(queries), np.int64)
        intervals = self._all_rows(len(queries))
        while len(queries):
            next_symbols = symbols[positions] + 1
            extended = self._first_rows[next_symbols] + self._transform.ranks(
                next_symbols, intervals
            )
            is_match = (next_symbols != _SEPARATOR) & (extended[0] < extended[1])
            is_match[is_match] = (
                self._holder_ranks.next_below(
                    extended[0, is_match], rank_bounds[queries[is_match]]
                )
                < extended[1, is_match]
            )
            needs_parent = ~is_match & (match_lengths > 0)
            intervals = np.where(is_match, extended, intervals)
            match_lengths = match_lengths + is_match
            intervals[:, needs_parent], match_lengths[needs_parent] = self._parents(
                intervals[:, needs_parent]
            )
            statistics[positions] = match_lengths
            positions = positions - ~needs_parent
            active = np.flatnonzero(positions >= offsets[queries])
            queries = queries[active]
            positions = positions[active]
            match_lengths = match_lengths[active]
            intervals = intervals.take(active, axis=1)
        return statistics

    def _all_rows(self, count: int) -> np.ndarray:
        return np.repeat([[0], [self._first_rows[-1]]], count, axis=1)

    def _parents(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval of each suffix array interval, and the parent's common prefix length."""
        lengths = self._common.values[intervals].max(axis=0)
        parents = self._all_rows(len(lengths))
        non_root = lengths > 0
        for side, direction in enumerate((-1, 1)):
            parents[side, non_root] = self._common.next_below(
                intervals[side, non_root], lengths[non_root], direction
            )
        return parents, lengths


class _MinSegmentTree:
    """A range-minimum segment tree over non-negative integers, right-padded with zeros."""

    def __init__(self, values: np.ndarray):
        self._leaves = level = 1 << len(values).bit_length()
        self._nodes = np.zeros(2 * level, np.min_scalar_type(values.max()))
        self.values = self._nodes[level:]
        self.values[: len(values)] = values
        while level := level // 2:
            children = self._nodes[2 * level : 4 * level]
            np.minimum(
                children[::2], children[1::2], out=self._nodes[level : 2 * level]
            )

    def next_below(
        self, positions: np.ndarray, bounds: np.ndarray, direction: int = 1
    ) -> np.ndarray:
        """Search from each position (inclusive) in `direction` and return the first index with a value below its bound.

        Such an index must exist.
        """
        near_child = int(direction < 0)
        results = np.empty(len(positions), np.int64)
        pending = np.arange(len(positions))
        nodes = positions + self._leaves
        while len(pending):
            is_below = self._nodes.take(nodes) < bounds
            results[pending] = nodes
            active = np.flatnonzero(~is_below | (nodes < self._leaves))
            pending = pending[active]
            nodes = nodes[active]
            bounds = bounds[active]
            is_below = is_below[active]
            neighbors = nodes + direction
            nodes = np.where(
                is_below,
                2 * nodes + near_child,
                neighbors >> (neighbors & 1 == near_child),
            )
        return results - self._leaves


def _build_suffix_and_lcp_arrays(
    text: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and LCP arrays by prefix doubling, sorting suffixes on at least their first `depth` symbols."""
    ranks, levels = (text + 1).astype(np.int32), []
    for exponent in range(depth.bit_length()):
        levels.append(np.append(ranks, np.zeros(2 * depth, np.int32)))
        rank_pairs = (
            ranks.astype(np.int64) << 32 | levels[-1][1 << exponent :][: len(text)]
        )
        suffix_array = np.argsort(rank_pairs)
        ranks[suffix_array] = np.cumsum(
            np.diff(rank_pairs[suffix_array], prepend=-1) != 0
        )
    lcp = np.zeros(len(text) - 1, np.int64)
    for exponent, level in reversed(list(enumerate(levels))):
        lcp += (
            level.take(suffix_array[1:] + lcp) == level.take(suffix_array[:-1] + lcp)
        ) * (1 << exponent)
    return suffix_array, np.append(0, lcp)
