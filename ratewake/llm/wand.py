"""An inverted index that evaluates batches of queries with block-max WAND (Ding and Suel, 2011)."""

from collections.abc import Iterator

import numpy as np

POSTINGS_PER_BLOCK = 4

# Floating-point tolerance for summing the same impacts in a different order.
_ROUNDING_TOLERANCE = 1e-9
_POSTING_BITS = 32


class BlockMaxIndex:
    """Posting lists of ``(entry, impact)`` for zero-based term IDs, stored contiguously.

    Each list is sorted by entry and ends with a sentinel posting past the last entry. An extra term, ``no_term``,
    has only the sentinel and is used to pad queries. Each posting stores the maximum impact in the rest of its list,
    plus its block's maximum impact and last entry. Bounds are tightest when impacts decrease as entry IDs increase.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block: int = POSTINGS_PER_BLOCK,
    ):
        self.no_term = int(terms.max(initial=-1)) + 1
        self._beyond = int(entries.max(initial=-1)) + 1
        term_ids = np.arange(self.no_term + 1)
        keys = self._key(
            np.append(terms, term_ids),
            np.append(entries, np.full(len(term_ids), self._beyond)),
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impacts = np.append(impacts, np.zeros(len(term_ids)))[order]
        self._terms, self._entries = np.divmod(self._keys, self._beyond + 1)

        postings = np.arange(len(keys))
        list_starts = np.searchsorted(self._terms, term_ids)
        impacts_by_term = np.split(self._impacts, list_starts[1:])
        self._rest_max = np.concatenate(
            [np.maximum.accumulate(values[::-1])[::-1] for values in impacts_by_term]
        )
        is_block_start = ((postings - list_starts[self._terms]) % block == 0) | (
            self._entries == self._beyond
        )
        block_starts = np.flatnonzero(is_block_start)
        block_ids = np.cumsum(is_block_start) - 1
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)[block_ids]
        self._block_last = np.maximum.reduceat(self._entries, block_starts)[block_ids]

        # A cursor is a posting index with its entry packed into the high bits, so cursors sort by entry.
        self._cursors = self._entries << _POSTING_BITS | postings
        self._first_cursors = self._cursors[list_starts]

    def _key(self, terms: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return terms.astype(np.int64, copy=False) * (self._beyond + 1) + entries

    def _seek(self, terms: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Return the index of each term's first posting at or after the given entry."""
        return np.searchsorted(self._keys, self._key(terms, entries))

    def search(
        self, queries: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every ``(query, entry, score)`` that meets the threshold. Scores sum the impacts of distinct terms.

        ``queries`` has one row of terms per query. All queries advance in lockstep, and each terminates early once
        its remaining postings cannot reach the threshold. The threshold must be positive.
        """
        threshold -= _ROUNDING_TOLERANCE
        cursors = np.sort(self._first_cursors[queries], axis=1)
        cursors[:, 1:][cursors[:, 1:] == cursors[:, :-1]] = self._cursors[-1]
        cursors = np.pad(cursors, ((0, 0), (0, 1)), constant_values=self._cursors[-1])
        query_ids = np.arange(len(queries))
        while len(query_ids):
            cursors.sort(axis=1)
            cursors = cursors[
                :,
                : np.searchsorted(cursors.min(axis=0), self._beyond << _POSTING_BITS)
                + 1,
            ]
            can_reach_threshold = (
                np.cumsum(self._rest_max[cursors & 2**_POSTING_BITS - 1], axis=1)
                >= threshold
            )
            active_rows = np.flatnonzero(can_reach_threshold[:, -1])
            if not len(active_rows):
                return
            query_ids = query_ids[active_rows]
            cursors = cursors[active_rows]
            rows = np.arange(len(active_rows))

            # No entry before the pivot can reach the threshold, and only the leading lists can contain the pivot.
            entries = cursors >> _POSTING_BITS
            pivots = entries[rows, can_reach_threshold[active_rows].argmax(axis=1)]
            is_leading = entries <= pivots[:, None]
            counts = is_leading.sum(axis=1)
            row_ids = np.repeat(rows, counts)
            row_starts = np.cumsum(counts) - counts
            terms = self._terms[cursors[is_leading] & 2**_POSTING_BITS - 1]
            postings = self._seek(terms, pivots[row_ids])

            # Score the pivot if its block-max upper bound meets the threshold; otherwise skip a whole block.
            is_candidate = (
                np.add.reduceat(self._block_max[postings], row_starts) >= threshold
            )
            on_pivot = is_candidate[row_ids] & (
                self._entries[postings] == pivots[row_ids]
            )
            scores = np.bincount(
                row_ids[on_pivot], self._impacts[postings[on_pivot]], len(rows)
            )
            is_match = scores >= threshold
            yield from zip(
                query_ids[is_match].tolist(),
                pivots[is_match].tolist(),
                scores[is_match].tolist(),
            )

            skip_to = np.minimum(
                np.minimum.reduceat(self._block_last[postings], row_starts) + 1,
                entries[rows, counts],
            )
            should_skip = ~is_candidate[row_ids] & (
                self._entries[postings] < skip_to[row_ids]
            )
            postings[should_skip] = self._seek(
                terms[should_skip], skip_to[row_ids[should_skip]]
            )
            cursors[is_leading] = self._cursors[postings + on_pivot]
