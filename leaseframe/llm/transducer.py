"""Minimal acyclic finite-state transducer (FST) from words to token ids (Mihov and Maurel, 2001).

The FST is stored as a single memory-mappable array. Each arc emits the common output prefix of all words that pass
through it. Emitting ids as early as possible leaves words with a common suffix with the same remaining outputs, so
those suffixes share states.
"""

from bisect import bisect_right
from collections.abc import Mapping
from operator import itemgetter
from os.path import commonprefix

import numpy as np

from leaseframe.llm.arrays import (
    find,
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
)
from leaseframe.llm.texts import Texts

# An arc label is either a byte value or the end-of-word marker.
_END_LABEL = 256
_NUM_LABELS = 257
_CELL_DTYPE = np.dtype("<u4")


def compile_lexicon(entries: Mapping[bytes, tuple[int, ...]]) -> bytes:
    """Build and serialize the FST as: arc count, root state, arc keys, arc targets, output offsets, output ids."""
    words = sorted(entries)
    outputs = [entries[word] for word in words]
    state_ids: dict[tuple, int] = {(): 0}

    def build_state(low: int, high: int, depth: int, num_emitted: int) -> int:
        arcs = []
        if low < high and len(words[low]) == depth:
            arcs.append((_END_LABEL, 0, outputs[low][num_emitted:]))
            low += 1
        while low < high:
            label = words[low][depth]
            stop = (
                high
                if high - low == 1
                else bisect_right(words, label, low, high, key=itemgetter(depth))
            )
            prefix = (
                outputs[low] if stop - low == 1 else commonprefix(outputs[low:stop])
            )
            arcs.append(
                (
                    label,
                    build_state(low, stop, depth + 1, len(prefix)),
                    prefix[num_emitted:],
                )
            )
            low = stop
        return state_ids.setdefault(tuple(arcs), len(state_ids))

    root = build_state(0, len(words), 0, 0)
    keys, targets, lengths, ids = [], [], [], []
    for arcs, source in state_ids.items():
        for label, target, output in sorted(arcs):
            keys.append(source * _NUM_LABELS + label)
            targets.append(target)
            lengths.append(len(output))
            ids += output
    sections = (
        [len(keys), root],
        keys,
        targets,
        lengths_to_offsets(np.array(lengths, np.int64)),
        ids,
    )
    return b"".join(np.array(section, _CELL_DTYPE).tobytes() for section in sections)


class Lexicon:
    """A compiled FST, memory-mapped so that all workers on a host share the same pages."""

    def __init__(self, path: str):
        buffer = np.asarray(np.memmap(path, _CELL_DTYPE, "r"))
        self.arcs, self._root = buffer[:2].tolist()
        sections = np.split(buffer[2:], [self.arcs, 2 * self.arcs, 3 * self.arcs + 1])
        self._keys, self._targets, self._offsets, self._ids = sections

    def look_up(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per word. Unknown words have a count of 0."""
        labels = np.insert(
            words.data.astype(_CELL_DTYPE), words.offsets[1:], _END_LABEL
        )
        path_offsets = lengths_to_offsets(words.lengths + 1)
        visited_arcs = np.full(len(labels), -1)
        positions = path_offsets[:-1]
        states = np.full(len(words), self._root, _CELL_DTYPE)
        while len(positions):
            visited_arcs[positions] = arcs = find(
                self._keys, states * _NUM_LABELS + labels[positions]
            )
            is_active = (arcs >= 0) & (labels[positions] != _END_LABEL)
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]
        is_known = visited_arcs[path_offsets[1:] - 1] >= 0
        arcs = visited_arcs[np.repeat(is_known, np.diff(path_offsets))]
        starts = self._offsets[arcs].astype(np.int64)
        output_lengths = self._offsets[arcs + 1] - starts
        counts = reduce_segments(
            np.add, output_lengths, lengths_to_offsets(np.diff(path_offsets) * is_known)
        )
        return self._ids[concat_ranges(starts, output_lengths)].astype(np.int32), counts
