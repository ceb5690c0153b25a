"""Batches of texts stored in a contiguous byte buffer, with vectorized splitting into words and lines."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from leaseframe.llm.arrays import hash_spans, lengths_to_segment_ids

SPACE = ord(" ")
_TERM_CHARACTER = regex.compile(r"[\p{L}\p{M}\p{N}]")
# Scripts that are written without spaces.
_UNSPACED_CHARACTER = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts, where text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, values: pa.Array | pa.ChunkedArray | Sequence[str | bytes | None]
    ) -> "Texts":
        """Build a batch from the given strings, treating nulls as empty."""
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        column = pc.fill_null(pa.array(values, pa.large_binary()), b"")
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:stop].tobytes()
            for start, stop in pairwise(self.offsets.tolist())
        )

    def __getitem__(self, rows: slice) -> "Texts":
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self, arrow_type: pa.DataType = pa.large_binary()) -> pa.Array:
        """Return a zero-copy Arrow array of type `large_binary` or `large_string`."""
        return pa.Array.from_buffers(
            arrow_type,
            len(self),
            [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)],
        )

    def ascii_lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(
            self.data + ((self.data - ord("A")) < 26) * np.uint8(32), self.offsets
        )

    def words(self) -> "Spans":
        """Split the texts on ASCII whitespace."""
        return self._runs((self.data != SPACE) & ((self.data - ord("\t")) > 4))

    def lines(self) -> "Spans":
        """Split the texts into non-empty lines."""
        return self._runs(self.data != ord("\n"))

    def terms(self) -> "Spans":
        """Tokenize into lowercase alphanumeric terms. In scripts written without spaces, each character is a term."""
        lowercased = Texts.of(pc.utf8_lower(self.to_arrow(pa.large_string())))
        data = lowercased.data
        is_term_byte = ((data - ord("a")) < 26) | ((data - ord("0")) < 10)
        non_ascii_indices = np.flatnonzero(data >= 0x80)
        is_lead_byte = data[non_ascii_indices] >= 0xC0
        code_points = decode_code_points(data[non_ascii_indices])
        is_term_byte[non_ascii_indices] = match_code_points(
            _TERM_CHARACTER, code_points
        )[np.cumsum(is_lead_byte) - 1]
        is_unspaced = match_code_points(_UNSPACED_CHARACTER, code_points)
        starts = non_ascii_indices[is_lead_byte][is_unspaced]
        return lowercased._runs(
            is_term_byte,
            np.concatenate([starts, starts + 3 + (code_points[is_unspaced] > 0xFFFF)]),
        )

    def _runs(self, mask: np.ndarray, split_points: np.ndarray | int = 0) -> "Spans":
        is_boundary = np.ones(len(mask) + 1, bool)
        is_boundary[1:-1] = ~(mask[:-1] & mask[1:])
        is_boundary[self.offsets] = is_boundary[split_points] = True
        starts = np.flatnonzero(mask & is_boundary[:-1])
        inclusive_ends = np.flatnonzero(mask & is_boundary[1:])
        return Spans(
            self.data,
            starts,
            inclusive_ends - starts + 1,
            np.searchsorted(starts, self.offsets),
        )


@dataclass(frozen=True)
class Spans:
    """Byte ranges within a batch of texts. The spans of text i have indices `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return lengths_to_segment_ids(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span."""
        return hash_spans(self.data, self.starts, self.lengths)

    def spaced(self) -> Texts:
        """Concatenate each text's spans, appending a space to every span."""
        packed = self.take(np.arange(len(self.starts)))
        return Texts(
            np.insert(packed.data, packed.offsets[1:], SPACE),
            packed.offsets[self.offsets] + self.offsets,
        )

    def take(self, indices: np.ndarray) -> Texts:
        """Return the spans at `indices`, each as a separate text."""
        with_gaps = Texts(
            self.data,
            np.append(0, np.column_stack([self.starts, self.starts + self.lengths])),
        )
        return Texts.of(with_gaps.to_arrow().take(2 * indices + 1))

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the spans, returning the unique values and each span's index into them."""
        encoded = self.take(np.arange(len(self.starts))).to_arrow().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def match_code_points(pattern: regex.Pattern, code_points: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that match `pattern`, evaluating it once per distinct code point."""
    lookup_table = np.bincount(code_points).astype(bool)
    unique_code_points = np.flatnonzero(lookup_table)
    lookup_table[unique_code_points] = [
        bool(pattern.match(chr(code_point)))
        for code_point in unique_code_points.tolist()
    ]
    return lookup_table[code_points]
