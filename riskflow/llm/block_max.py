"""A block-max inverted index for exact nearest-neighbour search over sparse vectors that skips most postings.

Postings are split into blocks of consecutive vectors, storing each term's maximum weight per block (Ding and Suel,
2011). This gives an upper bound on a query's dot product with any vector in a block. Blocks are scanned in descending
order of that bound until no remaining block can improve the top-k results.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from riskflow.llm.text import expand_ranges, lengths_to_offsets

# Allows for floating-point error, since an upper bound and its dot product are summed in different orders.
_SUM_TOLERANCE = 1e-12
# Scan a few blocks first, then grow the batch size to amortise the fixed cost of each read.
_FIRST_STRIDE, _STRIDE_GROWTH = 2, 8


class SparseVector(NamedTuple):
    """Distinct term ids with their positive weights."""

    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """An inverted index over ``vectors``. Bounds are tightest when similar vectors are adjacent in the input."""

    def __init__(
        self, vectors: Sequence[SparseVector], n_terms: int, block_size: int = 64
    ) -> None:
        row_ids = np.repeat(
            np.arange(len(vectors), dtype=np.int32),
            [len(vector.terms) for vector in vectors],
        )
        terms = np.concatenate(
            [np.empty(0, np.int64), *(vector.terms for vector in vectors)]
        )
        weights = np.concatenate([np.empty(0), *(vector.weights for vector in vectors)])
        self._block_max = np.zeros((n_terms, -(-len(vectors) // block_size)))
        np.maximum.at(self._block_max, (terms, row_ids // block_size), weights)

        cells = terms * self._block_max.shape[1] + row_ids // block_size
        order = np.argsort(cells, kind="stable")
        self._block_size = block_size
        self._places = row_ids[order] % block_size
        self._weights = weights[order]
        self._starts = lengths_to_offsets(
            np.bincount(cells, minlength=self._block_max.size)
        )

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` vectors by positive dot product, breaking ties by index."""
        upper_bounds = query.weights @ self._block_max[query.terms]
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        row_ids = np.empty(0, np.intp)
        scores = np.empty(0)
        min_score = np.finfo(float).tiny
        batch_size = _FIRST_STRIDE
        while len(pending):
            block_scores = self._read(query, pending[:batch_size])
            block_indices, offsets = np.nonzero(block_scores >= min_score)
            row_ids = np.concatenate(
                [row_ids, pending[block_indices] * self._block_size + offsets]
            )
            scores = np.concatenate([scores, block_scores[block_indices, offsets]])
            top_k = np.lexsort((row_ids, -scores))[:k]
            row_ids = row_ids[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = batch_size * _STRIDE_GROWTH
            if len(row_ids) == k:
                min_score = scores[-1]
                pending = pending[upper_bounds[pending] >= min_score - _SUM_TOLERANCE]
        return row_ids, scores

    def _read(self, query: SparseVector, blocks: np.ndarray) -> np.ndarray:
        """Compute the query's dot product with each vector in ``blocks``, returning one row per block."""
        cells = (query.terms[:, None] * self._block_max.shape[1] + blocks).ravel()
        starts = self._starts[cells]
        lengths = self._starts[cells + 1] - starts
        postings = expand_ranges(starts, lengths)
        term_indices, block_indices = np.divmod(np.arange(len(cells)), len(blocks))
        output_indices = (block_indices * self._block_size).repeat(
            lengths
        ) + self._places[postings]
        partial_scores = self._weights[postings] * query.weights[term_indices].repeat(
            lengths
        )
        return np.bincount(
            output_indices, partial_scores, len(blocks) * self._block_size
        ).reshape(len(blocks), -1)
