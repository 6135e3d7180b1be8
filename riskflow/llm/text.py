"""Text utilities for Spark tasks: UTF-8 encoding, tokenization and word n-gram hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, md5, unhex
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def text_digest(text: Column | str) -> Column:
    """Return a 16-byte MD5 digest for comparing texts, treating null as empty."""
    return unhex(md5(utf8(text)))


def map_text(
    function: Callable[..., Any],
    text: Column | str,
    result_type: str,
    *array_columns: Column | str,
) -> Column:
    """Apply ``function`` to the bytes of each text using an Arrow UDF.

    The row's value in each of ``array_columns`` is passed as an extra argument: an Arrow array, or None for null.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            function(text.as_py(), *(cell.values for cell in cells))
            for text, *cells in zip(*columns)
        ]
        return pa.array(results, arrow_type)

    return arrow_udf(apply, spark_type)(utf8(text), *array_columns)


def values_of(column: Iterable[pa.Scalar]) -> Iterator[Any]:
    """Lazily convert an Arrow column to Python values to avoid copying the whole batch."""
    return (value.as_py() for value in column)


def split_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word in the text, in order."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, split_words(text)), np.uint64)


def odd_constants(name: str, count: int) -> np.ndarray:
    """Generate pseudorandom odd 64-bit integers from ``name``, stable across machines and library versions."""
    return np.array(
        [xxhash.xxh64_intdigest(name.encode(), seed) | 1 for seed in range(count)],
        np.uint64,
    )


class WindowHash:
    """A multilinear hash over sliding windows of ``size`` consecutive words."""

    def __init__(self, size: int) -> None:
        if size < 1:
            raise ValueError("a window holds at least one word")
        self._weights = odd_constants("window", size)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Return one hash per window. Input shorter than a window yields one hash; empty input yields none."""
        return (
            np.correlate(hashes, self._weights[: len(hashes)])
            if len(hashes)
            else hashes
        )


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand each range into its indices ``start, start + 1, ...`` and concatenate them."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
