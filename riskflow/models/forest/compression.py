"""Storage format for trained forests: the nodes of each subtree are serialized as one compressed Arrow stream.

In an array of structs, a node takes about 90 bytes in each of an executor's read, sort and write buffers.
Compressed, it takes about 10, and only the task that traverses the tree decompresses it. The metadata Spark needs to
distribute the work is stored in separate columns: the node count and the distinct numeric split conditions (``tests``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    col,
    flatten,
    size,
)
from pyspark.sql.types import BinaryType

from riskflow.schemas import TREE_NODES_TYPE

COMPRESSED_SCHEMA = "tree_id bigint, stem int, nodes binary, n_nodes int, tests array<struct<feature: string, threshold: double>>"
_SPLIT_CONDITION_TYPE = pa.struct({"feature": pa.string(), "threshold": pa.float64()})


def is_compressed(subtrees: DataFrame) -> bool:
    """Return whether ``subtrees`` uses ``COMPRESSED_SCHEMA`` rather than arrays of nodes."""
    return isinstance(subtrees.schema["nodes"].dataType, BinaryType)


def compress_subtrees(
    tree_ids: np.ndarray, subtree_ids: np.ndarray, nodes: pa.ListArray
) -> pa.RecordBatch:
    """Compress subtrees into rows of ``COMPRESSED_SCHEMA``. All splits must be numeric."""
    return pa.record_batch(
        {
            "tree_id": pa.array(tree_ids, pa.int64()),
            "stem": pa.array(subtree_ids, pa.int32()),
            "nodes": pa.array(
                [_serialize_nodes(subtree.values) for subtree in nodes], pa.binary()
            ),
            "n_nodes": nodes.value_lengths(),
            "tests": _to_list_array(
                [_distinct_split_conditions(subtree.values) for subtree in nodes],
                _SPLIT_CONDITION_TYPE,
            ),
        }
    )


def decompress_nodes(nodes: pa.Array) -> pa.ListArray:
    """Decompress a non-empty ``nodes`` column into lists of nodes. Uncompressed input is returned unchanged."""
    if not (pa.types.is_binary(nodes.type) or pa.types.is_large_binary(nodes.type)):
        return nodes
    options = pa.ipc.IpcReadOptions(use_threads=False)
    streams = (
        pa.ipc.open_stream(payload.as_buffer(), options=options) for payload in nodes
    )
    subtrees = [stream.read_next_batch().to_struct_array() for stream in streams]
    return _to_list_array(subtrees, subtrees[0].type)


def expand_pieces(subtrees: DataFrame) -> DataFrame:
    """Lazily decompress ``subtrees`` into arrays of nodes. Each task decompresses one subtree at a time."""

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(position, 1)
            for batch in batches
            for position in range(len(batch))
        )
        return (
            row.set_column(2, "nodes", decompress_nodes(row["nodes"])) for row in rows
        )

    schema = f"tree_id bigint, stem int, nodes {TREE_NODES_TYPE}"
    return subtrees.select("tree_id", "stem", "nodes").mapInArrow(
        decompress_batches, schema
    )


def summarize_subtrees(subtrees: DataFrame) -> DataFrame:
    """Return ``tree_id, stem, n_nodes, tests`` and the split categories (``words``) of each subtree, compressed or not."""
    if is_compressed(subtrees):
        return subtrees.drop("nodes").withColumn("words", array().cast("array<string>"))
    return subtrees.select(
        "tree_id",
        "stem",
        size("nodes.categories").alias("n_nodes"),
        arrays_zip(
            *(col(f"nodes.{name}").alias(name) for name in _SPLIT_CONDITION_TYPE.names)
        ).alias("tests"),
        array_distinct(
            flatten(array_compact(array_distinct("nodes.categories")))
        ).alias("words"),
    )


def _serialize_nodes(nodes: pa.StructArray) -> bytes:
    batch = pa.RecordBatch.from_struct_array(nodes)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _distinct_split_conditions(nodes: pa.StructArray) -> pa.StructArray:
    features, thresholds = (
        nodes.field(name).dictionary_encode().drop_null()
        for name in _SPLIT_CONDITION_TYPE.names
    )
    n_thresholds = max(1, len(thresholds.dictionary))
    encoded_pairs = (
        features.indices.to_numpy().astype(np.int64) * n_thresholds
        + thresholds.indices.to_numpy()
    )
    feature_idx, threshold_idx = np.divmod(
        pc.unique(encoded_pairs).to_numpy(), n_thresholds
    )
    columns = [
        features.dictionary.take(feature_idx),
        thresholds.dictionary.take(threshold_idx),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_SPLIT_CONDITION_TYPE))


def _to_list_array(arrays: list[pa.Array], item_type: pa.DataType) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.chunked_array(arrays, item_type).combine_chunks()
    )
