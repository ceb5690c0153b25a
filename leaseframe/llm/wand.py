"""Inverted index that retrieves all entries reaching a score threshold using block-max WAND (Ding and Suel, 2011).

Queries are processed in vectorized batches, so each step takes only a few array operations. Blocks are ranges of entry
ids (Dimopoulos et al., 2013): block maxima prune most blocks first, then WAND pivoting runs on the live blocks.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leaseframe.llm.arrays import (
    find,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    reduce_segments,
    find_runs,
    iter_batch_slices,
)

_STEPS_PER_BATCH = 1 << 19


class BlockMaxIndex:
    """Index of (term, entry, weight) postings. Weights are positive integers, so bounds and scores are exact."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        block_size: int = 4,
    ):
        vocabulary, term_ids, term_counts = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        # Assign term ids in descending order of posting list length.
        term_order = np.argsort(-term_counts, kind="stable")
        self._vocabulary = pa.array(vocabulary[term_order])
        term_ids = np.argsort(term_order)[term_ids]
        order = np.lexsort((entries, term_ids))
        self._entries = entries[order]
        self._weights = weights[order]

        keys = term_ids[order] << 32 | self._entries // block_size
        block_starts, posting_counts = find_runs(keys)
        self._block_keys = keys[block_starts]
        self._block_offsets = lengths_to_offsets(posting_counts)
        self._block_maxima = reduce_segments(
            np.maximum, self._weights, self._block_offsets
        )
        self._term_blocks = np.bincount(self._block_keys >> 32)
        self._term_offsets = lengths_to_offsets(self._term_blocks)
        self._term_maxima = reduce_segments(
            np.maximum, self._block_maxima, self._term_offsets
        )
        self._blocks = int(entries.max(initial=0)) // block_size + 1

    def numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return the id of each term, or -1 if it is not in the index."""
        return pc.index_in(terms, self._vocabulary).fill_null(-1).to_numpy()

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return (query, entry, score) rows scoring at least `threshold`, given parallel arrays of query and term ids.

        An entry's score is the sum of its weights over the query's distinct terms.
        """
        keys = np.sort((query_ids << 32 | term_ids)[term_ids >= 0])
        keys = keys[find_runs(keys)[0]]
        query_ids = keys >> 32
        term_ids = keys & 0xFFFFFFFF
        counts = np.bincount(query_ids)
        offsets = lengths_to_offsets(counts)
        live_queries, live_blocks = self._live_blocks(
            query_ids, term_ids, offsets, threshold
        )
        hits = [np.zeros((0, 3), np.int64)]
        for batch in iter_batch_slices(
            lengths_to_offsets(counts[live_queries]), _STEPS_PER_BATCH
        ):
            batch_queries = live_queries[batch]
            batch_blocks = live_blocks[batch]
            pair_ids = lengths_to_segment_ids(counts[batch_queries])
            block_idx = find(
                self._block_keys,
                term_ids[concat_ranges(offsets[batch_queries], counts[batch_queries])]
                << 32
                | batch_blocks[pair_ids],
            )
            for hit_pairs, hit_entries, hit_scores in self._pivot(
                pair_ids[block_idx >= 0], block_idx[block_idx >= 0], threshold
            ):
                hits.append(
                    np.column_stack([batch_queries[hit_pairs], hit_entries, hit_scores])
                )
        return np.concatenate(hits)

    def _live_blocks(
        self,
        query_ids: np.ndarray,
        term_ids: np.ndarray,
        offsets: np.ndarray,
        threshold: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, block) pairs whose score upper bound reaches the threshold.

        A query's longest posting lists are skipped as long as their maxima sum to less than half the threshold. That
        sum is instead added to the upper bound of every block found through a shorter list.
        """
        cum_maxima = lengths_to_offsets(self._term_maxima[term_ids])
        is_skipped = (
            2 * (cum_maxima[1:] - cum_maxima[offsets[:-1]][query_ids]) < threshold
        )
        skipped_bounds = np.bincount(
            query_ids, self._term_maxima[term_ids] * is_skipped
        )
        scan_counts = np.where(is_skipped, 0, self._term_blocks[term_ids])
        live_keys = [np.zeros(0, np.int64)]
        for batch in iter_batch_slices(
            lengths_to_offsets(scan_counts)[offsets],
            _STEPS_PER_BATCH,
            max(_STEPS_PER_BATCH // self._blocks, 1),
        ):
            term_slice = slice(offsets[batch.start], offsets[batch.stop])
            block_idx = concat_ranges(
                self._term_offsets[term_ids[term_slice]], scan_counts[term_slice]
            )
            batch_queries = np.repeat(
                query_ids[term_slice] - batch.start, scan_counts[term_slice]
            )
            pair_keys = batch_queries * self._blocks + (
                self._block_keys[block_idx] & 0xFFFFFFFF
            )
            bounds = (
                np.bincount(pair_keys, self._block_maxima[block_idx])[pair_keys]
                + skipped_bounds[batch][batch_queries]
            )
            live_keys.append(
                np.unique(pair_keys[bounds >= threshold]) + batch.start * self._blocks
            )
        return np.divmod(np.concatenate(live_keys), self._blocks)

    def _pivot(
        self, pair_ids: np.ndarray, block_idx: np.ndarray, threshold: int
    ) -> list[tuple[np.ndarray, ...]]:
        """Run WAND with one cursor per (query, block) pair and term. Returns (pair, entry, score) arrays per step."""
        hits, cursors = [], self._block_offsets[block_idx]
        while len(cursors):
            order = np.argsort(pair_ids << 32 | self._entries[cursors], kind="stable")
            pair_ids = pair_ids[order]
            block_idx = block_idx[order]
            cursors = cursors[order]
            entries, (starts, lengths) = self._entries[cursors], find_runs(pair_ids)
            # The pivot is the first cursor whose cumulative maxima reach the threshold, so no earlier entry can match.
            cum_maxima = lengths_to_offsets(self._block_maxima[block_idx])
            pivots = np.searchsorted(cum_maxima, cum_maxima[starts] + threshold) - 1
            has_pivot = pivots < starts + lengths
            pivot_entries = entries[np.minimum(pivots, starts + lengths - 1)]
            is_aligned = has_pivot & (entries[starts] == pivot_entries)
            should_advance = entries < np.repeat(pivot_entries + is_aligned, lengths)
            scores = np.add.reduceat(self._weights[cursors] * should_advance, starts)
            is_hit = is_aligned & (scores >= threshold)
            hits.append(
                (pair_ids[starts][is_hit], pivot_entries[is_hit], scores[is_hit])
            )
            cursors = cursors + should_advance
            is_active = np.repeat(has_pivot, lengths) & (
                cursors < self._block_offsets[block_idx + 1]
            )
            pair_ids = pair_ids[is_active]
            block_idx = block_idx[is_active]
            cursors = cursors[is_active]
        return hits
