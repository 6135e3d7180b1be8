"""Bitmap-based traversal of the top levels of many trees, using one bit per row and node."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

# Near the root, evaluating every split on all rows is cheaper than looking up each row's current node.
TOP_LEVELS = 7

# Trees share most of their splits, so this many split results are cached, at one bit per row.
_SPLIT_CACHE_SIZE = 1_024


class SplitEvaluator:
    """Caches splits on feature-major ``columns``. ``above(feature, threshold)`` is a bitmap of rows over the threshold."""

    def __init__(self, columns: np.ndarray) -> None:
        self.columns = columns
        self.above = lru_cache(_SPLIT_CACHE_SIZE)(
            lambda feature, threshold: pack_bits(columns[feature] > threshold)
        )


def pack_bits(mask: np.ndarray) -> np.ndarray:
    """Pack a boolean mask into a bitmap, zero-padded to whole 64-bit words."""
    bitmap = np.zeros(-(-len(mask) // 64), np.uint64)
    bitmap.view(np.uint8)[: -(-len(mask) // 8)] = np.packbits(mask)
    return bitmap


def route_through_levels(
    levels: Sequence[Sequence[np.ndarray]], n_rows: int
) -> np.ndarray:
    """Return each row's position in the level below ``levels``, given a bitmap per node of rows that would go right.

    Each level lists the previous level's left children, then its right children. A leaf acts as both of its children.
    """
    n_words = -(-n_rows // 64)
    node_bitmaps = np.empty((1 << len(levels), n_words), np.uint64)
    positions = np.zeros(8 * n_words, np.uint64)
    node_bitmaps[0] = ~np.uint64(0)
    for depth, split_bitmaps in enumerate(levels):
        left = node_bitmaps[: len(split_bitmaps)]
        right = node_bitmaps[len(split_bitmaps) : 2 * len(split_bitmaps)]
        np.concatenate(split_bitmaps, out=right.ravel())
        right &= left
        left ^= right
        # Each position is one byte, so one 64-bit operation sets this level's bit for eight rows.
        positions |= (
            np.unpackbits(np.bitwise_or.reduce(right).view(np.uint8)).view(np.uint64)
            << depth
        )
    return positions.view(np.uint8)[:n_rows]
