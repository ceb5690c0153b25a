"""Pre-tokenization, merging and decoding for byte-level BPE with end-of-word suffixes, from `tokenizers` JSON."""

import heapq
import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from leaseframe.llm.arrays import (
    find,
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
)
from leaseframe.llm.texts import Texts

# Prefix that marks a word as a special token. This byte never occurs in valid UTF-8.
_SPECIAL_TOKEN_MARKER = b"\xff"
# Characters up to U+023F have a lower lead byte. They are already in NFC and are stable across Unicode versions.
_FIRST_COMPLEX_BYTE = 0xC9
_MAX_VECTORIZED_BYTES = 64
_NO_RANK = 1 << 30


class Vocabulary:
    """A BPE vocabulary. Only supports specs that apply NFC, lowercase and split on a regex that drops whitespace."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        token_to_id = {**model["vocab"], **self._specials}
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )

        alphabet = _bytes_to_unicode()
        self._inner = np.array([token_to_id[char] for char in alphabet])
        self._final = np.array(
            [token_to_id[char + model["end_of_word_suffix"]] for char in alphabet]
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = {
            token_to_id[left] << 32 | token_to_id[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = np.array([token_to_id[left + right] for left, right in merges])
        self._pairs, self._pair_ranks = np.array(sorted(self._ranks.items())).T.copy()

        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._word_or_break = regex.compile(f"{pattern}|\n")
        sorted_specials = sorted(self._specials, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, sorted_specials)) or '(?!)'})"
        )
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

    def split(
        self, chunks: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Pre-tokenize chunks, which must not contain ASCII whitespace, into normalized words.

        Returns the distinct words, their dictionary indices in sequence, and each chunk's start and count within
        that sequence.
        """
        texts = Texts.of(chunks)
        is_complex = (
            reduce_segments(np.maximum, texts.data, texts.offsets)
            >= _FIRST_COMPLEX_BYTE
        )
        for special_token in self._specials:
            is_complex |= pc.match_substring(chunks, special_token).to_numpy(
                zero_copy_only=False
            )
        simple_texts = Texts.of(chunks.filter(~is_complex))
        lines = (
            np.insert(simple_texts.data, simple_texts.offsets[1:], ord("\n"))
            .tobytes()
            .decode()
            .lower()
        )
        complex_words = (
            self._split_intricate(chunk.decode())
            for chunk in chunks.filter(is_complex).to_pylist()
        )
        words = pa.array(
            [*self._word_or_break.findall(lines), *chain.from_iterable(complex_words)],
            pa.large_binary(),
        )
        is_break = pc.equal(words, b"\n").to_numpy(zero_copy_only=False)
        ends = np.flatnonzero(is_break) - np.arange(len(chunks))
        counts = np.diff(ends, prepend=0)
        inverse = np.argsort(np.argsort(is_complex, kind="stable"), kind="stable")
        encoded = words.filter(~is_break).dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            (ends - counts)[inverse],
            counts[inverse],
        )

    def merge(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges, lowest rank first. Returns the concatenated token ids and the token count per word."""
        needs_fallback = (words.lengths > _MAX_VECTORIZED_BYTES) | (
            words.data[words.offsets[:-1]] == _SPECIAL_TOKEN_MARKER[0]
        )
        symbols = self._inner[words.data]
        symbols[words.offsets[1:] - 1] = self._final[words.data[words.offsets[1:] - 1]]
        counts = words.lengths
        for word_idx in np.flatnonzero(needs_fallback).tolist():
            start, stop = words.offsets[word_idx : word_idx + 2]
            if words.data[start] == _SPECIAL_TOKEN_MARKER[0]:
                ids = [self._specials[words.data[start + 1 : stop].tobytes().decode()]]
            else:
                ids = self._merge_long(symbols[start:stop].tolist())
            symbols[start : start + len(ids)], counts[word_idx] = ids, len(ids)
        self._merge_in_lockstep(
            symbols, words.offsets[:-1], counts, np.flatnonzero(~needs_fallback)
        )
        return (
            symbols[concat_ranges(words.offsets[:-1], counts)].astype(np.int32),
            counts,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join each sequence's tokens with spaces, as `tokenizers` does without a decoder. Unknown ids are skipped."""
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        return pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens), " "
        )

    def _split_intricate(self, chunk: str) -> list[str | bytes]:
        """Split a chunk using `tokenizers`, whose Unicode tables differ from Python's for rare characters."""
        words: list[str | bytes] = []
        for i, part in enumerate(self._special.split(chunk)):
            if i % 2:
                words.append(_SPECIAL_TOKEN_MARKER + part.encode())
            else:
                words += [
                    word
                    for word, _ in self._splitter.pre_tokenize_str(
                        self._normalizer.normalize_str(part)
                    )
                ]
        return [*words, "\n"]

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_idx = find(self._pairs, left << 32 | right)
        return np.where(pair_idx >= 0, self._pair_ranks[pair_idx], _NO_RANK)

    def _merge_in_lockstep(
        self,
        out: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        word_idx: np.ndarray,
    ) -> None:
        """Merge one pair per unfinished word in each vectorized step, writing finished words to `out` and `counts`."""
        # Terminate each word with a sentinel that never merges.
        lengths = counts[word_idx] + 1
        symbols = out.take(concat_ranges(starts[word_idx], lengths), mode="clip")
        symbols[lengths_to_offsets(lengths)[1:] - 1] = -1
        ranks = self._rank_of(symbols, np.roll(symbols, -1))
        while len(word_idx):
            offsets = lengths_to_offsets(lengths)[:-1]
            min_ranks, positions = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), offsets),
                1 << 32,
            )
            done = min_ranks == _NO_RANK
            counts[word_idx[done]] = lengths[done] - 1
            out[concat_ranges(starts[word_idx[done]], lengths[done] - 1)] = symbols[
                concat_ranges(offsets[done], lengths[done] - 1)
            ]
            positions = positions[~done]
            symbols[positions] = self._merged[min_ranks[~done]]
            ranks[positions - 1] = self._rank_of(
                symbols[positions - 1], symbols[positions]
            )
            ranks[positions] = self._rank_of(symbols[positions], symbols[positions + 2])
            keep = np.repeat(~done, lengths)
            keep[positions + 1] = False
            symbols = symbols[keep]
            ranks = ranks[keep]
            word_idx = word_idx[~done]
            lengths = lengths[~done] - 1

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to a single word of any length, using a min-heap over a doubly linked list."""
        symbols.append(-1)
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))

        def rank_at(pos: int) -> int:
            return self._ranks.get(
                symbols[pos] << 32 | symbols[next_pos[pos]], _NO_RANK
            )

        heap = [
            rank << 32 | pos
            for pos in range(len(symbols) - 1)
            if (rank := rank_at(pos)) < _NO_RANK
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if rank != rank_at(pos):
                continue
            symbols[pos], symbols[next_pos[pos]] = int(self._merged[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for neighbor in (prev_pos[pos], pos):
                if neighbor >= 0 and (rank := rank_at(neighbor)) < _NO_RANK:
                    heapq.heappush(heap, rank << 32 | neighbor)
        return [symbol for symbol in symbols if symbol >= 0]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its token character: itself if visible in Latin-1, otherwise a code point above U+00FF."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    steps = (spec["normalizer"] or {}).get("normalizers", []) + (
        spec["pre_tokenizer"] or {}
    ).get("pretokenizers", [])
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_options += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "normalized")
    ]
    has_expected_steps = [step["type"] for step in steps] == [
        "NFC",
        "Replace",
        "Lowercase",
        "Split",
        "ByteLevel",
    ]
    if (
        not has_expected_steps
        or not model.get("end_of_word_suffix")
        or spec["decoder"]
        or any(unsupported_options)
    ):
        raise ValueError(
            "only lower-casing byte-level BPE with word ends and without a decoder is supported"
        )
