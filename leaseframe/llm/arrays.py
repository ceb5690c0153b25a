"""NumPy building blocks for ragged arrays and hashes, used inside tasks."""

from collections.abc import Iterator

import numpy as np

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive pieces begins, and last where they end."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    numbers = np.repeat(starts - offsets[:-1], lengths)
    numbers += np.arange(offsets[-1])
    return numbers


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs in which all columns stay the same."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(begins))


def reduce_segments(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each of the consecutive pieces of `values`. An empty piece gives 0."""
    filled = np.flatnonzero(np.diff(offsets))
    reduced = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    reduced[filled] = operation.reduceat(values, offsets[filled])
    return reduced


def iter_batch_slices(
    offsets: np.ndarray, size: int, most_pieces: int | None = None
) -> Iterator[slice]:
    """Group consecutive pieces into slices of at most `size` elements. A larger piece gets a slice of its own."""
    start, count = 0, len(offsets) - 1
    while start < count:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1, start + 1
        )
        stop = min(stop, start + (most_pieces or count))
        yield slice(start, stop)
        start = stop


def find(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key in the sorted array `known`, or -1."""
    if not len(known):
        return np.full(len(keys), -1)
    places = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[places] == keys, places, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, by the finalizer of SplitMix64."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """For each position of a byte array, and its end, the next eight bytes as one little-endian integer."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of a byte array, which depends on its content alone."""
    eights = sliding_uint64_view(data)
    hashes = mix64(eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    steps = concat_ranges(1, further) * 8
    parts = eights[np.repeat(starts[long], further) + steps]
    parts &= _LOW_BYTE_MASKS[np.minimum(np.repeat(lengths[long], further) - steps, 8)]
    parts += steps.view(np.uint64) * GOLDEN_RATIO_64
    hashes[long] += reduce_segments(np.add, mix64(parts), lengths_to_offsets(further))
    return mix64(hashes)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return 1 / (1 + np.exp(-np.maximum(logits, -60)))
