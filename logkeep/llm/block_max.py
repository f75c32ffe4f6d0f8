"""Exact top-k search over sparse vectors with a block-max inverted index (Ding and Suel, SIGIR 2011)."""

import numpy as np

from logkeep.llm.arrays import concat_ranges, run_starts

# Upper bounds and scores are summed in different orders, so rounding error can put a bound just below a score.
_EPSILON = 1e-9


class BlockMaxIndex:
    """Posting lists of non-negative weights, partitioned into row blocks that each store their maximum weight.

    The maxima give an upper bound on the score of every row in a block. Search scans blocks by descending bound
    and stops when no remaining bound reaches the k-th best score. Pruning works best when similar rows are adjacent.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_rows: int = 32,
    ):
        order = np.lexsort((rows, terms))
        self._rows = rows[order]
        self._weights = weights[order]
        terms = terms[order]
        self._starts = run_starts(terms, self._rows // block_rows)
        self._sizes = np.diff(self._starts, append=len(terms))
        self._blocks = self._rows[self._starts] // block_rows
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._first_of_term = np.searchsorted(
            terms[self._starts], np.arange(n_terms + 1)
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by dot product with the query, and their scores.

        Ties are broken by lowest row index. Rows that share no term with the query are never returned.
        """
        n_lists = self._first_of_term[terms + 1] - self._first_of_term[terms]
        list_ids = concat_ranges(self._first_of_term[terms], n_lists)
        weights = np.repeat(weights, n_lists)
        blocks = self._blocks[list_ids]
        upper_bounds = np.bincount(blocks, weights * self._maxima[list_ids])
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = 4
        while len(pending_blocks):
            in_batch = np.zeros(len(upper_bounds), bool)
            in_batch[pending_blocks[:batch_size]] = True
            new_rows, new_scores = self._score(
                list_ids[in_batch[blocks]], weights[in_batch[blocks]]
            )
            rows = np.concatenate([rows, new_rows])
            scores = np.concatenate([scores, new_scores])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = batch_size * 4
            if len(rows) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] + _EPSILON >= scores[-1]
                ]
        return rows, scores

    def _score(
        self, list_ids: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings = concat_ranges(self._starts[list_ids], self._sizes[list_ids])
        rows, inverse = np.unique(self._rows[postings], return_inverse=True)
        return rows, np.bincount(
            inverse, np.repeat(weights, self._sizes[list_ids]) * self._weights[postings]
        )
