"""Succinct data structures with vectorized rank queries."""

import numpy as np

from leaseframe.llm.arrays import lengths_to_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """Bits packed into 64-bit words, with the cumulative popcount before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )
        self.size, self.zeros = len(bits), len(bits) - int(self._before[-1])

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position (rank1)."""
        word_idx = positions >> 6
        return self._before.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & _LOW_BIT_MASKS.take(positions & 63)
        )


class WaveletTree:
    """A sequence compressed to within one bit per symbol of its entropy. Every symbol from 0 to the maximum must occur.

    A symbol's depth in the tree is its Shannon code length. The nodes of each level share one bit vector, ordered so
    that no pointers are needed (Claude, Navarro and Ordóñez, 2015). A *path* encodes a symbol's branch decisions, least
    significant bit first, followed by a sentinel 1 bit.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        self._paths = _paths(
            np.maximum(np.ceil(np.log2(len(symbols) / counts)), 1).astype(np.int64)
        )
        self._levels: list[BitVector] = []
        paths = self._paths[symbols]
        while len(paths):
            level_bits = (paths & 1).astype(bool)
            self._levels.append(BitVector(level_bits))
            paths = (
                np.concatenate(
                    [paths.compress(~level_bits), paths.compress(level_bits)]
                )
                >> 1
            )
            paths = paths[: np.count_nonzero(paths > 1)]
        self._leaves = self._descend(
            np.arange(len(counts)), np.zeros(len(counts), np.int64)
        ).astype(np.int32)

    @property
    def bits(self) -> int:
        """Total number of bits across all levels."""
        return sum(level.size for level in self._levels)

    def ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. 2-D `positions` give one result row per input row."""
        return self._descend(symbols, positions) - self._leaves[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        # Sort the shortest paths first, so the queries still active at each level form a contiguous suffix.
        order = np.argsort(self._paths[symbols])
        paths = self._paths[symbols[order]]
        positions = positions.take(order, axis=-1)
        for depth, level in enumerate(
            self._levels[: int(paths.max(initial=1)).bit_length() - 1]
        ):
            first_active = np.searchsorted(paths, np.int32(2 << depth))
            active = positions[..., first_active:]
            ones = level.ones_before(active)
            active[:] = np.where(
                paths[first_active:] >> depth & 1, level.zeros + ones, active - ones
            )
        leaf_positions = np.empty_like(positions)
        leaf_positions[..., order] = positions
        return leaf_positions


def _paths(code_lengths: np.ndarray) -> np.ndarray:
    """Build a prefix code with the given lengths, placing leaves last in each level so that levels have no gaps."""
    paths = np.zeros(len(code_lengths), np.int32)
    nodes = np.zeros(1, np.int32)
    for depth in range(code_lengths.max()):
        nodes = np.append(nodes, nodes | 1 << depth)[
            : np.count_nonzero(code_lengths > depth)
        ]
        leaf_symbols = np.flatnonzero(code_lengths == depth + 1)
        nodes, leaves = np.split(nodes, [len(nodes) - len(leaf_symbols)])
        paths[leaf_symbols] = leaves | 2 << depth
    return paths
