"""Pack tokenised documents into training sequences, splitting only those that exceed the sequence length.

Chunks are distributed across partitions of bounded size, each packed by best-fit decreasing. Dual-feasible
functions give a lower bound on a partition's sequence count; a partition that meets it is provably optimal. While
an optimality gap remains, partitions exchange chunks and repack them. This shuffles only lengths, not token ids.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    lit,
    pmod,
    struct,
    xxhash64,
)

from riskflow.functions.hashing import fingerprint
from riskflow.llm.bpe import BytePairCodec, pack_token_ids
from riskflow.llm.frames import nest_columns, keep, scratch_tables, unnest_columns
from riskflow.llm.text import expand_ranges, lengths_to_offsets, utf8
from riskflow.operators.ordered import with_row_number
from riskflow.operators.skew import lookup_join

_MIN_PARTITIONS = 4
_MAX_BOUND_THRESHOLDS = 512


def tokenize_and_chunk(
    docs: DataFrame, codec: BytePairCodec, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``), append ``end_id``, and split into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (the 0-based chunk index), ``start``, ``length``, ``ids_crc32`` and ``ids``
    (little-endian 32-bit integers). Only a document's first chunk can be shorter than ``capacity``. A null or empty
    text yields one chunk containing only ``end_id``. Duplicate rows and rows with null ids are processed like any
    other; extra columns are ignored.
    """

    def split_into_chunks(
        doc_ids: pa.Array, token_lists: pa.ListArray
    ) -> pa.RecordBatch:
        ids = np.insert(
            token_lists.values.to_numpy(), token_lists.offsets.to_numpy()[1:], end_id
        )
        doc_lengths = token_lists.value_lengths().to_numpy().astype(np.int64) + 1
        chunk_counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
        chunk_idx = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
        end = doc_lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
        length = np.minimum(end, capacity)
        columns = {
            "piece": chunk_idx.astype(np.int32),
            "start": end - length,
            "length": length,
        }
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_idx),
                **columns,
                "ids": pack_token_ids(ids, lengths_to_offsets(length)),
            }
        )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for token_lists in codec.encode_batch(batch["text"]):
                yield split_into_chunks(doc_ids, token_lists)
                doc_ids = doc_ids[len(token_lists) :]

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text")
    )
    chunks = texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )
    return chunks.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32"), "ids"
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    *,
    partition_size: int = 50_000,
    max_exchanges: int = 3,
) -> DataFrame:
    """Assign each row of ``chunks`` a ``sequence_id`` and an ``offset``, placing a sequence's chunks contiguously.

    ``gap`` is an upper bound on the excess sequences in the partition that placed the chunk; 0 proves optimality.
    All columns are shuffled along with ``length``, so drop the token ids first and join them back with
    ``assemble_sequences``. The result depends only on row contents; duplicate rows are placed separately. A null
    length counts as 0, and a length outside 0 to ``capacity`` raises an error. Each task holds about
    ``partition_size`` chunks regardless of input size.
    """
    hashes = fingerprint(chunks.columns)
    rows = nest_columns(chunks, size=coalesce("length", lit(0)).cast("long"), **hashes)
    with scratch_tables(chunks.sparkSession) as materialize:
        rows = materialize(rows)
        n_partitions = max(_MIN_PARTITIONS, math.ceil(rows.count() / partition_size))
        singletons = with_row_number(rows, list(hashes), "number").withColumn(
            "sequence_id", col("number")
        )
        packed, finalized = (
            materialize(_repack(singletons, col("number") % n_partitions, capacity)),
            [],
        )
        for iteration in range(max_exchanges):
            candidates = packed.filter("offered")
            if not _may_benefit_from_repack(candidates, capacity):
                break
            finalized.append(packed.filter("NOT offered"))
            partition_key = pmod(
                xxhash64("sequence_id", lit(iteration)),
                math.ceil(candidates.count() / partition_size),
            )
            packed = materialize(_repack(candidates, partition_key, capacity))
        return keep(
            unnest_columns(
                reduce(DataFrame.union, finalized, packed),
                "sequence_id",
                "offset",
                "gap",
            )
        )


def assemble_sequences(chunks: DataFrame, placements: DataFrame) -> DataFrame:
    """Build training rows (``sequence_id``, ``ids``) from the outputs of ``tokenize_and_chunk`` and ``pack_chunks``."""
    join_key = struct("doc_id", "piece", "length", "ids_crc32").alias("identity")
    chunk_tokens = chunks.select(join_key, "ids").dropDuplicates(["identity"])
    joined = lookup_join(
        placements.select(join_key, "sequence_id", "offset"),
        chunk_tokens,
        ["identity"],
        "inner",
    )
    sorted_chunks = array_sort(collect_list(struct("offset", "ids")))["ids"]
    ids = aggregate(sorted_chunks, lit(b""), lambda acc, chunk: concat(acc, chunk))
    return joined.groupBy("sequence_id").agg(ids.alias("ids"))


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, in input order, to the fullest bin that can hold it, and return the bin ids."""
    bin_ids, n_bins = [], 0
    # Bit r of ``free_space_mask`` is set while some bin has exactly r units of free space.
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for size in sizes.tolist():
        if feasible_mask := free_space_mask >> size:
            free_space = size + (feasible_mask & -feasible_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bin_ids.append(bin_id)
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << free_space - size
    return np.array(bin_ids, np.int64)


def bin_count_lower_bound(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the bins needed to pack ``counts[i]`` items of each size ``sizes[i]``.

    A dual-feasible function f keeps every bin feasible, so the sum of f(size) / f(capacity) is a lower bound. Uses
    the function families of Martello and Toth, of Fekete and Schepers, and of Carlier, Clautiaux and Moukrim.
    """
    x = np.append(sizes, capacity)
    thresholds = np.unique(
        np.minimum(x, capacity - x + 1).clip(1, max(capacity // 2, 1))
    )
    t = thresholds[:: math.ceil(len(thresholds) / _MAX_BOUND_THRESHOLDS), None]
    k = np.arange(1, 21)[:, None]
    families = (
        np.where(x > capacity - t, capacity, np.where(x < t, 0, x)),
        np.where(
            (k + 1) * x % capacity == 0, k * x, (k + 1) * x // capacity * capacity
        ),
        np.select(
            [2 * x > capacity, 2 * x < capacity],
            [2 * (capacity // t - (capacity - x) // t), 2 * (x // t)],
            capacity // t,
        ),
    )
    return max(
        min(len(sizes), 1),
        *(int((-(-(f[:, :-1] @ counts) // f[:, -1])).max()) for f in families),
    )


def _may_benefit_from_repack(candidates: DataFrame, capacity: int) -> bool:
    """Return whether the candidate sequences span multiple partitions and their count exceeds the lower bound."""
    sequence_count = count_if(col("number") == col("sequence_id"))
    size_stats = (
        candidates.groupBy("size")
        .agg(count("*"), sequence_count, F.min("partition"), F.max("partition"))
        .toArrow()
    )
    sizes, counts, n_sequences, min_partition, max_partition = (
        column.to_numpy() for column in size_stats.columns
    )
    return (
        len(sizes) > 0
        and min_partition.min() < max_partition.max()
        and n_sequences.sum() > bin_count_lower_bound(sizes, counts, capacity)
    )


def _repack(rows: DataFrame, partition_key: Column, capacity: int) -> DataFrame:
    """Repack each partition by best-fit decreasing, keeping the existing packing if it uses fewer sequences.

    A sequence's id is the row number of its longest chunk. Underfilled sequences are marked ``offered`` for the
    next exchange, since chunks from other partitions may fill them. A partition with an optimality gap also marks
    full sequences of more than two chunks, to free up their small chunks.
    """

    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("number", "ascending")])
        sizes = table["size"].to_numpy()
        if sizes[0] > capacity or sizes[-1] < 0:
            raise ValueError(f"the length of a piece must lie between 0 and {capacity}")
        packings = (best_fit(sizes, capacity), table["sequence_id"].to_numpy())
        best_packing = min(packings, key=lambda packing: len(np.unique(packing)))
        _, longest_idx, bin_ids = np.unique(
            best_packing, return_index=True, return_inverse=True
        )

        bin_loads = np.bincount(bin_ids, sizes).astype(np.int64)
        by_bin = np.argsort(bin_ids, kind="stable")
        offsets = np.empty_like(sizes)
        offsets[by_bin] = (
            np.cumsum(sizes[by_bin])
            - sizes[by_bin]
            - (np.cumsum(bin_loads) - bin_loads)[bin_ids[by_bin]]
        )
        gap = len(bin_loads) - bin_count_lower_bound(
            *np.unique(sizes, return_counts=True), capacity
        )
        placement = {
            "sequence_id": table["number"].to_numpy()[longest_idx][bin_ids],
            "offset": offsets,
            "gap": np.full(len(sizes), gap),
            "offered": (
                (bin_loads < capacity) | (np.bincount(bin_ids) > 2) & (gap > 0)
            )[bin_ids],
        }
        return pa.table(dict(zip(table.column_names, table.columns)) | placement)

    keyed = rows.select(
        "row", "size", "number", partition_key.alias("partition"), "sequence_id"
    )
    schema = keyed.selectExpr(
        "*", "0L AS offset", "0L AS gap", "false AS offered"
    ).schema.toNullable()
    return keyed.groupBy("partition").applyInArrow(pack_partition, schema)
