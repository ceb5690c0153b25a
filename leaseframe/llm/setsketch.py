"""SetSketch (Ertl, 2021): a MinHash variant whose registers store truncated logarithms of exponential minima.

Each element generates points with exponentially distributed spacings and assigns each point to a random register.
A register stores the quantized logarithm of its smallest point. The sketch of a union is the register-wise maximum,
and the probability that two sketches match in a register approximates the Jaccard similarity of their sets.
"""

import numpy as np

from leaseframe.llm.arrays import GOLDEN_RATIO_64, mix64

REGISTER_DTYPE = np.dtype("<u2")
BASE = 1.001
RATE = 20.0
_SEARCH_STEPS = 24


def build_sketches(
    hashes: np.ndarray, set_ids: np.ndarray, num_sets: int, num_registers: int
) -> np.ndarray:
    """Build one row of registers per set from each element's 64-bit hash and set index.

    An element stops generating points once they exceed all minima of its set, so large sets cost one point per element.
    """
    minima = np.full((num_sets, num_registers), np.inf)
    last_points, num_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        batch_size = num_drawn // 2 + 1
        random_bits = mix64(
            hashes
            + np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_RATIO_64
        )
        spacings = np.log(((random_bits >> 24).view(np.int64) + 0.5) * 2.0**-40) / (
            -RATE * num_registers
        )
        points = (
            np.cumsum(spacings, axis=0) + last_points
            if batch_size > 1
            else spacings + last_points
        )
        register_indices = (
            (random_bits & 0xFFFFFF).view(np.int64) * num_registers >> 24
        ) + set_ids * num_registers
        np.minimum.at(minima.ravel(), register_indices.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        hashes = hashes[active]
        set_ids = set_ids[active]
        last_points = points[-1, active]
        num_drawn = num_drawn + batch_size
    return np.clip(
        np.floor(1 - np.log(minima) / np.log(BASE)), 0, np.iinfo(REGISTER_DTYPE).max
    ).astype(REGISTER_DTYPE)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge sketches pairwise into sketches of the set unions."""
    return np.maximum(first, second)


class JointLikelihood:
    """Likelihood model for the Jaccard similarity of pairs of sets, given their sketches and cardinalities.

    It uses the number of registers in which each sketch is greater as well as the number that are equal. For sets of
    different sizes, this is more accurate than using only the fraction of equal registers.
    """

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_size: np.ndarray,
        second_size: np.ndarray,
    ):
        self._ahead = (first > second).sum(axis=1)
        self._behind = (first < second).sum(axis=1)
        self._equal = first.shape[1] - self._ahead - self._behind
        self._share = first_size / (first_size + second_size)
        self.largest = np.minimum(first_size, second_size) / np.maximum(
            first_size, second_size
        )

    def at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of the given Jaccard similarity."""
        p_greater = _lead_probability(self._share - (1 - self._share) * similarity)
        p_less = _lead_probability(1 - self._share - self._share * similarity)
        log_probs = np.log(
            np.maximum([p_greater, p_less, 1 - p_greater - p_less], 1e-300)
        )
        return (
            self._ahead * log_probs[0]
            + self._behind * log_probs[1]
            + self._equal * log_probs[2]
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood similarity, found by bisection on the slope of the concave log-likelihood."""
        low = np.zeros(len(self.largest))
        high = self.largest
        for _ in range(_SEARCH_STEPS):
            middle = (low + high) / 2
            delta = (high - low) / 64
            is_increasing = self.at(middle + delta) > self.at(middle - delta)
            low = np.where(is_increasing, middle - delta, low)
            high = np.where(is_increasing, high, middle + delta)
        return (low + high) / 2

    def may_reach(self, threshold: float, miss_probability: float) -> np.ndarray:
        """Return a mask of the pairs whose similarity may reach `threshold`, using a likelihood-ratio test.

        A pair at or above the threshold is rejected with probability at most `miss_probability`.
        """
        estimate = self.estimate()
        log_ratio = self.at(estimate) - self.at(np.maximum(estimate, threshold))
        return (self.largest >= threshold - 1e-12) & (
            log_ratio <= -np.log(miss_probability)
        )


def _lead_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a register is strictly greater, given the fraction of the union unique to its set."""
    return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)
