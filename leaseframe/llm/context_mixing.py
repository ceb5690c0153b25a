"""A byte-level language model based on logistic context mixing (Mahoney, 2005).

Each byte is encoded as a sequence of binary decisions in a Huffman tree. For each decision, counters for hashed
contexts of zero to five bytes produce six predictions. These are mixed in the logistic domain, using weights selected
by two gates, and the result is refined by an adaptive probability map (APM). A final mixer adapts online to each
document.

An *n-gram* is a byte together with the five preceding bytes, packed into a little-endian integer. Every stage before
the final mixer depends only on the n-gram, so its output is cached.
"""

import heapq
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from leaseframe.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sliding_uint64_view,
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
    sigmoid,
)
from leaseframe.llm.texts import Texts

# End-of-text marker, also used to pad the context at the start of a text. This byte never occurs in valid UTF-8.
END = 0xFF
NUM_ORDERS = 6
CONTEXT_BITS = 8 * (NUM_ORDERS - 1)
_NUM_INPUTS = NUM_ORDERS + 1
_NUM_NODES = 255
# The first gate counts the orders with at least this many observations; the second gate is the Huffman tree node.
_CONFIDENCE_THRESHOLDS = (1, 4, 32)
_NUM_CONFIDENCE_GATES = (NUM_ORDERS + 1) ** len(_CONFIDENCE_THRESHOLDS)
_MAX_LOGIT = 12
_NUM_KNOTS = 2 * _MAX_LOGIT + 2
_NUM_WEIGHTS = _NUM_INPUTS * (_NUM_CONFIDENCE_GATES + _NUM_NODES)
NUM_PARAMETERS = _NUM_WEIGHTS + _NUM_NODES * _NUM_KNOTS
_NGRAM_BATCH_SIZE = 4096
_NGRAMS_PER_STEP = 512
_MIN_STEPS = 64
_LEARNING_RATE = 0.03
_CACHE_BITS = 21
_CACHE_ROWS = 6_000_000
# The final mixer combines the APM output with the predictions of these context orders.
_DOCUMENT_ORDERS = [0, 2, 4]
_SEGMENT_BYTES = 1024
_DOCUMENT_LEARNING_RATE = 0.3


def grams_of(texts: Texts) -> np.ndarray:
    """Return the n-gram ending at each byte of the texts."""
    context_len = NUM_ORDERS - 1
    ngrams = (
        sliding_uint64_view(np.append(np.zeros(context_len, np.uint8), texts.data))[
            : len(texts.data)
        ]
        & (1 << 8 * NUM_ORDERS) - 1
    )
    for pos in range(context_len):
        ngrams[texts.offsets[:-1][texts.lengths > pos] + pos] |= (
            1 << 8 * (context_len - pos)
        ) - 1
    return ngrams.view(np.int64)


class HuffmanCode:
    """A Huffman code built from byte counts. Stores the nodes on each byte's path and the bit taken at each node."""

    def __init__(self, byte_counts: np.ndarray):
        pseudocount = int(byte_counts.sum()) // 65536 + 1
        trees = [
            (count + pseudocount, [byte])
            for byte, count in enumerate(byte_counts.tolist())
        ]
        heapq.heapify(trees)
        paths: list[list[tuple[int, int]]] = [[] for _ in trees]
        for node in reversed(range(_NUM_NODES)):
            branches = heapq.heappop(trees), heapq.heappop(trees)
            for bit, (_, symbols) in enumerate(branches):
                for byte in symbols:
                    paths[byte].insert(0, (node, bit))
            heapq.heappush(
                trees,
                (branches[0][0] + branches[1][0], branches[0][1] + branches[1][1]),
            )
        self.lengths = np.array([len(path) for path in paths])
        self._nodes, self._bits = np.concatenate(paths).T.copy()

    def decisions(
        self, ngrams: np.ndarray, num_slots: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's number of decisions, and each decision's node, bit and counter slot for every order."""
        lengths = self.lengths[ngrams >> CONTEXT_BITS]
        path_idx = concat_ranges(
            lengths_to_offsets(self.lengths)[ngrams >> CONTEXT_BITS], lengths
        )
        orders = np.arange(NUM_ORDERS)[:, None]
        contexts = (
            ngrams & (1 << CONTEXT_BITS) - 1
        ) >> CONTEXT_BITS - 8 * orders | orders + 1 << CONTEXT_BITS
        base_slots = (mix64(contexts.view(np.uint64)) >> 32).view(np.int64) * (
            num_slots - _NUM_NODES
        ) >> 32
        return (
            lengths,
            self._nodes[path_idx],
            self._bits[path_idx],
            np.repeat(base_slots, lengths, axis=1) + self._nodes[path_idx],
        )


@dataclass(frozen=True)
class ContextCounters:
    """Counts of the 0 and 1 bits observed for each hashed context and Huffman node."""

    code: HuffmanCode
    counters: np.ndarray

    def learn_mixing(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Fit the mixer and APM parameters to the training n-grams using online gradient descent (AdaGrad).

        Predictions use leave-one-out counts; otherwise the mixer would heavily overweight long contexts.
        """
        parameters = np.zeros(NUM_PARAMETERS, np.float32)
        grad_sq_sum = np.ones(NUM_PARAMETERS)
        permutation = np.argsort(mix64(ngrams.view(np.uint64)))
        batches = np.array_split(permutation, len(permutation) // _NGRAMS_PER_STEP + 1)
        for batch in batches * -(-_MIN_STEPS // len(batches)):
            gradient = _MixerForwardPass(
                self, parameters, ngrams[batch], leave_out=True
            ).gradient(counts[batch])
            grad_sq_sum += gradient**2
            parameters -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
        return parameters


class _MixerForwardPass:
    """Mixer and APM output for each decision of an n-gram batch. Zero parameters give equal weights and a no-op APM."""

    def __init__(
        self,
        predictors: ContextCounters,
        parameters: np.ndarray,
        ngrams: np.ndarray,
        leave_out: bool = False,
    ):
        self.lengths, nodes, self.bits, slots = predictors.code.decisions(
            ngrams, len(predictors.counters)
        )
        zeros, ones = np.moveaxis(predictors.counters.take(slots, axis=0), 2, 0).copy()
        if leave_out:
            zeros = np.maximum(zeros - (self.bits == 0), 0)
            ones = np.maximum(ones - (self.bits == 1), 0)
        self.inputs = np.ones((_NUM_INPUTS, len(nodes)), np.float32)
        np.log((ones + 0.2) / (zeros + 0.2), out=self.inputs[:NUM_ORDERS])
        totals = zeros + ones
        confidence = np.zeros(len(nodes), np.int64)
        for threshold in _CONFIDENCE_THRESHOLDS:
            confidence = confidence * (NUM_ORDERS + 1) + (totals >= threshold).view(
                np.uint8
            ).sum(axis=0, dtype=np.uint8)
        self._gates = confidence, _NUM_CONFIDENCE_GATES + nodes
        weights = parameters[:_NUM_WEIGHTS].reshape(_NUM_INPUTS, -1)
        corrections = parameters[_NUM_WEIGHTS:]
        gated_weights = weights.take(self._gates[0], axis=1) + weights.take(
            self._gates[1], axis=1
        )
        gated_weights[:NUM_ORDERS] += 1 / NUM_ORDERS
        mixed = np.clip(
            np.einsum("in,in->n", gated_weights, self.inputs), -_MAX_LOGIT, _MAX_LOGIT
        )
        lower_knot = np.floor(mixed)
        self._knots = nodes * _NUM_KNOTS + _MAX_LOGIT + lower_knot.astype(np.int64)
        self._along = mixed - lower_knot
        self.logits = (
            mixed
            + corrections[self._knots] * (1 - self._along)
            + corrections[self._knots + 1] * self._along
        )

    def gradient(self, counts: np.ndarray) -> np.ndarray:
        errors = (sigmoid(self.logits) - self.bits) * np.repeat(counts, self.lengths)
        num_gates = _NUM_WEIGHTS // _NUM_INPUTS
        num_knots = NUM_PARAMETERS - _NUM_WEIGHTS
        weight_grads = [
            sum(np.bincount(gate, row, num_gates) for gate in self._gates)
            for row in self.inputs * errors
        ]
        apm_grad = np.bincount(self._knots, errors * (1 - self._along), num_knots)
        return np.concatenate(
            [
                *weight_grads,
                apm_grad
                + np.bincount(self._knots + 1, errors * self._along, num_knots),
            ]
        )


@dataclass(frozen=True)
class ContextMixer:
    """A trained model: context counters and the mixing parameters fitted to them."""

    predictors: ContextCounters
    parameters: np.ndarray

    def bits(self, texts: Texts, bytes_at_once: int = 1 << 17) -> np.ndarray:
        """Return the code length of each text in bits. Each text should end with `END`.

        The final mixer is reset for each text and updated only after a segment has been scored. The lengths therefore
        correspond to a decodable code, and each is independent of the other texts.
        """
        segment_counts = -(-texts.lengths // _SEGMENT_BYTES)
        segment_starts = concat_ranges(0, segment_counts) * _SEGMENT_BYTES
        bounds = np.append(
            np.repeat(texts.offsets[:-1], segment_counts) + segment_starts,
            len(texts.data),
        )
        ngrams = grams_of(texts)
        losses = []
        cache = self._cache
        for chunk_start in range(
            0, len(segment_starts), bytes_at_once // _SEGMENT_BYTES
        ):
            chunk = bounds[
                chunk_start : chunk_start + bytes_at_once // _SEGMENT_BYTES + 1
            ]
            lengths = self.predictors.code.lengths.take(
                texts.data[chunk[0] : chunk[-1]]
            )
            offsets = lengths_to_offsets(lengths)
            shifts = cache.first_rows(ngrams[chunk[0] : chunk[-1]]) - offsets[:-1]
            for (start, stop), pos_in_text in zip(
                pairwise((chunk - chunk[0]).tolist()), segment_starts[chunk_start:]
            ):
                if pos_in_text == 0:
                    weights = np.eye(1, 1 + len(_DOCUMENT_ORDERS), dtype=np.float32)[0]
                rows = shifts[start:stop].repeat(lengths[start:stop]) + np.arange(
                    offsets[start], offsets[stop]
                )
                inputs = cache.rows.take(rows, axis=0).T.copy()
                odds_against = np.exp(np.minimum(-weights @ inputs, 60))
                inv_probs = odds_against + 1
                # Logarithms are expensive, so take one per product of eight factors, which cannot overflow.
                losses.append(
                    np.log2(
                        np.multiply.reduceat(
                            inv_probs, np.arange(0, len(rows), 8), dtype=float
                        )
                    ).sum()
                )
                weights += (
                    inputs
                    @ (odds_against / inv_probs)
                    * (_DOCUMENT_LEARNING_RATE / len(rows))
                )
        return reduce_segments(
            np.add, np.array(losses, np.float64), lengths_to_offsets(segment_counts)
        )

    @cached_property
    def _cache(self) -> "_InputCache":
        return _InputCache(self.predictors, self.parameters)


class _InputCache:
    """Caches the final mixer's inputs for recent n-grams: one row per decision, negated when the true bit is 0."""

    def __init__(self, predictors: ContextCounters, parameters: np.ndarray):
        self._predictors = predictors
        self._parameters = parameters
        self._used = 0
        # Direct-mapped: each slot holds the latest n-gram that hashed to it and the index of that n-gram's first row.
        self._slots = np.full((1 << _CACHE_BITS, 2), -1)
        self.rows = np.empty((_CACHE_ROWS, 1 + len(_DOCUMENT_ORDERS)), np.float32)

    def first_rows(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's start index in `rows`, computing cache misses. Valid only until the next call."""
        cached_ngrams, row_starts = self._slots.take(
            _hash_to_cache_slot(ngrams), axis=0
        ).T
        misses = np.flatnonzero(cached_ngrams != ngrams)
        uncached, inverse = np.unique(ngrams[misses], return_inverse=True)
        offsets = self._used + lengths_to_offsets(
            self._predictors.code.lengths[uncached >> CONTEXT_BITS]
        )
        if offsets[-1] > len(self.rows):
            if not self._used:
                self.rows = np.empty((offsets[-1], self.rows.shape[1]), np.float32)
            self._slots[:], self._used = -1, 0
            return self.first_rows(ngrams)
        for start in range(0, len(uncached), _NGRAM_BATCH_SIZE):
            forward = _MixerForwardPass(
                self._predictors,
                self._parameters,
                uncached[start : start + _NGRAM_BATCH_SIZE],
            )
            inputs = np.vstack([forward.logits, forward.inputs[_DOCUMENT_ORDERS]])
            inputs *= (2 * forward.bits - 1).astype(np.float32)
            self.rows[offsets[start] : offsets[start] + len(forward.bits)] = inputs.T
        slots, first_idx = np.unique(_hash_to_cache_slot(uncached), return_index=True)
        self._slots[slots], self._used = (
            np.column_stack([uncached[first_idx], offsets[first_idx]]),
            offsets[-1],
        )
        row_starts[misses] = offsets[inverse]
        return row_starts


def _hash_to_cache_slot(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - _CACHE_BITS).view(np.int64)
