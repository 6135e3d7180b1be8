"""Array literals and index lookups."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, from_json, get, lit, nullif


def constant_array(values: Sequence[Any], element_type: str) -> Column:
    """Build an array literal, sent to the JVM as a single JSON string and constant-folded by the optimiser."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def array_index_of(values: Column, value: Column) -> Column:
    """Return the zero-based index of ``value`` in the array ``values``; null if it is null or not found."""
    return (nullif(array_position(values, value), lit(0)) - 1).cast("int")


def is_in_index_set(index: Column, indices: Collection[int]) -> Column:
    """Check whether a small, non-negative ``index`` is in ``indices``, using a boolean lookup array."""
    mask = [False] * (max(indices, default=0) + 1)
    for position in indices:
        mask[position] = True
    return coalesce(get(constant_array(mask, "boolean"), index.cast("int")), lit(False))
