"""Chunked broadcasts and Arrow rebatching, so UDFs can use lookup tables of any size in bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession

BLOCK_ROWS = 100_000


class BroadcastParts:
    """Chunks that are broadcast separately. The driver and each task hold at most one in memory at a time."""

    def __init__(self, spark: SparkSession, parts: Iterable[Any]) -> None:
        self._shared = [spark.sparkContext.broadcast(part) for part in parts]

    def __iter__(self) -> Iterator[Any]:
        for broadcast in self._shared:
            yield broadcast.value
            if len(self._shared) > 1:
                # Workers cache every broadcast value they read. Evict this one; it is reloaded from disk on demand.
                vars(broadcast).pop("_value", None)


def rebatch[T: (pa.Array, pa.RecordBatch)](batches: Iterable[T]) -> Iterator[T]:
    """Concatenate small Arrow batches into blocks of about ``BLOCK_ROWS`` rows to amortise per-batch overhead."""

    def concat(parts: list[T]) -> T:
        return (
            pa.concat_arrays(parts)
            if isinstance(parts[0], pa.Array)
            else pa.concat_batches(parts)
        )

    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_rows := n_rows + len(batch)) >= BLOCK_ROWS:
            yield concat(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield concat(buffer)
