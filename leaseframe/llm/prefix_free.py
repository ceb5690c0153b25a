"""Prefix-free parsing (Boucher et al., 2019) for sorting corpus suffixes by their first `depth` bytes.

A *trigger* is a fixed-width string selected by a rolling hash based only on its content. A *phrase* extends from just
after the start of one trigger to the end of the next. Every phrase suffix at least as long as a trigger therefore
contains exactly one trigger, at its end, and no such suffix is a prefix of another. As a result, two corpus suffixes
can be compared by the ranks of their phrase suffixes in the dictionary's suffix array, with ties broken by the ranks
of the remaining text in the parse's suffix array.

Suffixes with the same first `depth` bytes have the same first trigger, so they can be partitioned by trigger and each
partition sorted independently.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from leaseframe.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from leaseframe.llm.texts import Texts

_HASH_WINDOW_BYTES = 4
_WINDOW_BATCH_SIZE = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parser whose triggers are dense enough that every `depth`-byte string contains a complete trigger."""

    depth: int

    def __post_init__(self) -> None:
        if not 8 <= self.depth <= 500:
            raise ValueError("repeats must be between 8 and 500 bytes long")

    @property
    def width(self) -> int:
        """The trigger length in bytes."""
        return (self.depth + _HASH_WINDOW_BYTES + 1) // 2

    @property
    def gap(self) -> int:
        """The maximum distance between consecutive triggers."""
        return self.width - _HASH_WINDOW_BYTES

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return trigger start offsets: the windows whose minimum rolling hash is at the first or last position.

        Unlike a hash-modulo test, this bounds the phrase length for any input (Edgar, 2021).
        """
        starts = range(0, len(data) - self.width + 1, _WINDOW_BATCH_SIZE)
        offsets = (
            start
            + self._triggers_in(
                data[start : start + _WINDOW_BATCH_SIZE + self.width - 1]
            )
            for start in starts
        )
        return np.concatenate([np.zeros(0, np.int64), *offsets])

    def _triggers_in(self, data: np.ndarray) -> np.ndarray:
        hashes = (
            np.ndarray(len(data) - _HASH_WINDOW_BYTES + 1, "<u4", data, strides=(1,))
            * _HASH_MULTIPLIER
        )
        window_min, window_size = hashes, 1
        while window_size <= self.gap:
            step = min(window_size, self.gap + 1 - window_size)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            window_size = window_size + step
        return np.flatnonzero(
            (window_min == hashes[: -self.gap]) | (window_min == hashes[self.gap :])
        )

    def corpus_order(
        self,
        contexts: np.ndarray,
        trigger_offsets: np.ndarray,
        suffix_counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order of the given suffixes and a mask of where the first `depth` bytes change in that order.

        Row i of `contexts` holds the end of a phrase and the text after it. Its trigger starts at `trigger_offsets[i]`,
        and the suffixes to sort start at its first `suffix_counts[i]` bytes. Suffixes are indexed in row-major order.
        """
        data = contexts.ravel()
        row_starts = np.arange(len(contexts)) * contexts.shape[1]
        row_indices = lengths_to_segment_ids(suffix_counts)
        suffix_offsets = concat_ranges(0, suffix_counts)
        suffix_ranks, first_suffixes = self._dictionary_ranks(
            data, row_starts, trigger_offsets
        )
        parse_ranks, lcp = self._parse_ranks(
            data,
            row_starts + trigger_offsets,
            suffix_counts + self.depth - 1 - trigger_offsets,
        )

        dictionary_keys = suffix_ranks[first_suffixes[row_indices] + suffix_offsets]
        parse_keys = parse_ranks[row_indices]
        order = np.argsort(dictionary_keys << 32 | parse_keys)
        dictionary_keys = dictionary_keys[order]
        parse_keys = parse_keys[order]
        prefix_lengths = (trigger_offsets[row_indices] - suffix_offsets)[order]
        # With `prefix_lengths` bytes before the trigger, the parse suffixes must match on the rest of `depth`.
        group_ids = np.cumsum(
            lcp < self.depth - np.arange(self.gap)[:, None], axis=1, dtype=np.int32
        )[prefix_lengths, parse_keys]
        return order, np.append(
            True, (np.diff(dictionary_keys) != 0) | (np.diff(group_ids) != 0)
        )

    def _dictionary_ranks(
        self, data: np.ndarray, starts: np.ndarray, trigger_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the inverse suffix array of the distinct phrases and each input phrase's start offset in it."""
        max_length = self.gap - 1 + self.width
        phrases = _as_byte_strings(
            spans_to_padded_matrix(
                data, starts, trigger_offsets + self.width, max_length
            )
        )
        _, unique_indices, parse = np.unique(
            phrases, return_index=True, return_inverse=True
        )
        counts = trigger_offsets[unique_indices] + 1
        lengths = np.repeat(
            trigger_offsets[unique_indices] + self.width, counts
        ) - concat_ranges(0, counts)
        suffixes = _as_byte_strings(
            spans_to_padded_matrix(
                data, concat_ranges(starts[unique_indices], counts), lengths, max_length
            )
        )
        return (
            np.unique(suffixes, return_inverse=True)[1],
            lengths_to_offsets(counts)[parse],
        )

    def _parse_ranks(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the parse's inverse suffix array and its longest common prefix (LCP) array, measured in bytes.

        The text starting at each trigger is encoded as a sequence of phrase ranks; the last phrase may be truncated.
        Because no phrase is a prefix of another, these sequences sort in the same order as their bytes.
        """
        rows = spans_to_padded_matrix(data, starts, lengths, self.depth + 1)
        row_indices, phrase_starts = np.divmod(
            self.triggers(rows.ravel()), self.depth + 1
        )
        row_indices, phrase_starts = (
            column[phrase_starts + self.width <= lengths[row_indices]]
            for column in (row_indices, phrase_starts)
        )
        remaining_counts = (
            np.searchsorted(row_indices, row_indices, "right")
            - np.arange(len(row_indices))
            - 1
        )
        phrase_ends = np.where(
            remaining_counts > 0,
            np.roll(phrase_starts, -1) + self.width,
            lengths[row_indices],
        )
        parse = _ranks(
            spans_to_padded_matrix(
                data,
                starts[row_indices] + phrase_starts,
                phrase_ends - phrase_starts,
                self.depth,
            )
        )
        row_ranks = _compute_suffix_ranks(parse, remaining_counts)[phrase_starts == 0]
        _, unique_indices, ranks = np.unique(
            row_ranks, return_index=True, return_inverse=True
        )
        mismatches = np.diff(rows[unique_indices], axis=0) != 0
        mismatches[:, -1] = True
        return ranks, np.append(0, mismatches.argmax(axis=1))


def spans_to_padded_matrix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return spans of a byte array as matrix rows, truncated or zero-padded to `width`."""
    rows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    rows *= np.tri(width + 1, width, -1, np.uint8)[np.minimum(lengths, width)]
    return rows


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return rows.view(f"S{rows.shape[1]}").ravel()


def _ranks(rows: np.ndarray) -> np.ndarray:
    """Return the dense rank of each row, sorting only the distinct rows."""
    encoded = (
        Texts(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])
        .to_arrow()
        .dictionary_encode()
    )
    order = np.argsort(
        _as_byte_strings(Texts.of(encoded.dictionary).data.reshape(-1, rows.shape[1]))
    )
    return np.argsort(order)[encoded.indices.to_numpy()]


def _compute_suffix_ranks(
    parse: np.ndarray, remaining_counts: np.ndarray
) -> np.ndarray:
    """Rank suffixes by prefix doubling. `remaining_counts[i]` is the number of symbols after i in its sequence."""
    for level in range(int(remaining_counts.max()).bit_length()):
        next_ranks = np.where(
            remaining_counts >> level, np.roll(parse, -1 << level) + 1, 0
        )
        parse = np.unique(parse << 32 | next_ranks, return_inverse=True)[1]
    return parse
