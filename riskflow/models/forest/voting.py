"""Shuffle-based scoring of a forest kept as a Spark table, by cogrouping rows with size-bounded bundles of trees.

A bundle holds several small trees, or a slice of one large tree's subtrees. Each row is shuffled once to every
bundle it needs, encoded as one small code per feature, and gets one partial vote total from each. Trees and rows
are shuffled in serialized form, with rows batched into blocks (``ward``) and indexed within them (``seats``).
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, inline

from riskflow.limits import MAX_BRANCH_ROWS, MAX_BROADCAST_KEYS
from riskflow.models.forest.compression import summarize_subtrees
from riskflow.models.forest.tops import SplitEvaluator
from riskflow.models.forest.trees import (
    TOP_SUBTREE_ID,
    Tree,
    to_feature_matrix,
    assemble_trees,
)
from riskflow.operators.blocks import BLOCK_ROWS, BroadcastParts, rebatch
from riskflow.session import limit_arrow_batch_size
from riskflow.sources.tables import create_local_df

# Votes are summed as integer multiples of this unit, so probabilities do not depend on summation order.
VOTE_UNIT = 2.0**-42

# The low bits of a row id are its index within a block; the remaining bits are the block id.
_ROW_INDEX_BITS = 14

# Scoring runs in batches, so a task can score this many times the rows it would use to train a subtree.
_SUBTREES_PER_LANE = 4


class TreeGroup(NamedTuple):
    """Trees that share a bundle, or a single tree whose subtrees are distributed across ``n_slices`` bundles."""

    tree_ids: list[int]
    n_slices: int


class RowCodec(NamedTuple):
    """Encodes each value as its rank among the split points in ``levels``, or unchanged if ``levels`` is None."""

    n_features: int
    levels: list[np.ndarray] | None

    @classmethod
    def of(
        cls, subtrees_df: DataFrame, features: Sequence[str], words: Sequence[str]
    ) -> RowCodec:
        """Build a codec from the split thresholds, or a pass-through codec if there are too many to broadcast."""
        max_splits = MAX_BROADCAST_KEYS.of(subtrees_df.sparkSession)
        splits = (
            summarize_subtrees(subtrees_df)
            .select(inline("tests"))
            .dropna()
            .distinct()
            .limit(max_splits + 1)
            .toArrow()
        )
        if len(splits) > max_splits:
            return cls(len(features), None)
        names, thresholds = (column.to_numpy() for column in splits.columns)
        reserved_levels = [*range(len(words) + 1), np.inf]
        return cls(
            len(features),
            [
                np.union1d(thresholds[names == name], reserved_levels)
                for name in features
            ],
        )

    def pack(self, columns: np.ndarray) -> np.ndarray:
        """Encode a feature-major matrix as an ``(n_rows, n_features)`` array of codes."""
        codes = (
            columns
            if self.levels is None
            else list(map(np.searchsorted, self.levels, columns))
        )
        return np.array(codes, self._code_type).T.copy()

    def unpack(self, packed: bytes) -> np.ndarray:
        """Decode to a feature-major matrix whose values give the same split results as the originals."""
        codes = np.frombuffer(packed, self._code_type).reshape(-1, self.n_features).T
        return (
            codes.copy()
            if self.levels is None
            else np.array(list(map(np.take, self.levels, codes)))
        )

    @property
    def _code_type(self) -> np.dtype:
        return (
            np.dtype(np.float64)
            if self.levels is None
            else np.min_scalar_type(max(map(len, self.levels)))
        )


def tree_votes(tree: Tree, evaluator: SplitEvaluator) -> np.ndarray:
    """Return each row's class 1 probability from ``tree``, in units of ``VOTE_UNIT``."""
    return np.rint(
        tree.share_of_ones.take(tree.leaves(evaluator)) * (1 / VOTE_UNIT)
    ).astype(np.int64)


def pack_bundles(
    subtrees_df: DataFrame,
    runs: Sequence[TreeGroup],
    features: Sequence[str],
    words: Sequence[str],
    n_tasks: int,
) -> DataFrame:
    """Serialize each tree or slice to a ``bundle, tree_id, tree`` row, round-robin across ``n_tasks`` tasks."""

    def serialize_tree(subtrees: pa.Table) -> pa.Table:
        ((_, tree),) = assemble_trees(subtrees, features, words)
        return (
            subtrees.select(["bundle", "tree_id"])
            .take([0])
            .append_column("tree", pa.array([tree.to_bytes()]))
        )

    assignments, total_slices = [], 0
    for first_bundle, group in _index_by_first_bundle(runs).items():
        for tree_id in group.tree_ids:
            assignments.append((tree_id, first_bundle, total_slices, group.n_slices))
            total_slices += group.n_slices
    assignments = create_local_df(
        subtrees_df.sparkSession,
        assignments,
        "tree_id bigint, first int, first_turn int, n_slices int",
    )
    slices = expr(
        f"explode(IF(stem = {TOP_SUBTREE_ID}, sequence(0, n_slices - 1), array(stem % n_slices)))"
    )
    return (
        subtrees_df.join(broadcast(assignments), "tree_id")
        .withColumn("slice", slices)
        .selectExpr(
            "first + slice AS bundle",
            "first_turn + slice AS turn",
            "tree_id",
            "stem",
            "nodes",
        )
        .repartitionById(min(n_tasks, total_slices), "turn")
        .groupBy("turn")
        .applyInArrow(serialize_tree, "bundle int, tree_id bigint, tree binary")
    )


def sum_votes(
    voters: DataFrame,
    bundles: DataFrame,
    runs: Sequence[TreeGroup],
    trunks: BroadcastParts,
    codec: RowCodec,
    words: Sequence[str],
) -> DataFrame:
    """Return the vote total for each row of ``voters`` as ``_voter, _votes``.

    ``voters`` must be materialized and hold a row id that increases within each file, followed by the features.
    ``bundles`` is built from the tree groups in ``runs``, and ``trunks`` holds the top subtree of each sliced tree.
    """
    spark = voters.sparkSession
    limit_arrow_batch_size(spark)
    routed_df = _route_rows_to_bundles(
        voters, _index_by_first_bundle(runs), trunks, codec, words
    )

    # To mitigate skew, replicate hot bundles and salt their payloads across the replicas (lanes).
    row_counts = sorted(routed_df.groupBy("bundle").agg(F.sum("n_rows")).collect())
    n_lanes = [
        -(-n_rows // (_SUBTREES_PER_LANE * MAX_BRANCH_ROWS.of(spark)))
        for _, n_rows in row_counts
    ]
    lanes = zip(
        (bundle for bundle, _ in row_counts),
        itertools.accumulate(n_lanes, initial=0),
        n_lanes,
    )
    lanes = broadcast(
        create_local_df(spark, lanes, "bundle int, first_lane int, n_lanes int")
    )
    salted_df = routed_df.join(lanes, "bundle").selectExpr(
        "first_lane + pmod(hash(ward), n_lanes) AS lane", "ward", "seats", "codes"
    )
    replicas_df = bundles.join(lanes, "bundle")
    replicas_df = replicas_df.selectExpr(
        "explode(sequence(first_lane, first_lane + n_lanes - 1)) AS lane", "tree"
    )

    def score_payloads(payloads: pa.Table, bundle: pa.Table) -> pa.Table:
        partial_sums = []
        for sizes, codes in _batch_payloads(payloads):
            evaluator = SplitEvaluator(codec.unpack(b"".join(codes)))
            totals = sum(
                tree_votes(Tree.from_bytes(tree.as_py()), evaluator)
                for tree in bundle["tree"]
            )
            partial_sums += [
                part.tobytes() for part in np.split(totals, np.cumsum(sizes)[:-1])
            ]
        return payloads.select(["ward", "seats"]).append_column(
            "votes", pa.array(partial_sums, pa.binary())
        )

    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = max(
        1,
        min(
            sum(n_lanes),
            2 * n_cores
            + sum(n_rows for _, n_rows in row_counts) // MAX_BRANCH_ROWS.default,
        ),
    )
    payloads, trees = (
        df.repartitionById(n_tasks, "lane").groupBy("lane")
        for df in (salted_df, replicas_df)
    )
    votes_df = payloads.cogroup(trees).applyInArrow(
        score_payloads, "ward bigint, seats binary, votes binary"
    )
    return votes_df.groupBy("ward").applyInArrow(
        _sum_block_votes, "_voter bigint, _votes bigint"
    )


def _index_by_first_bundle(runs: Sequence[TreeGroup]) -> dict[int, TreeGroup]:
    return dict(
        zip(itertools.accumulate((group.n_slices for group in runs), initial=0), runs)
    )


def _route_rows_to_bundles(
    voters: DataFrame,
    groups_by_bundle: dict[int, TreeGroup],
    trunks: BroadcastParts,
    codec: RowCodec,
    words: Sequence[str],
) -> DataFrame:
    """Build a payload per block and bundle. Whole trees get every row; slices get those routed by the top subtree."""
    unsliced_bundles = [
        bundle for bundle, group in groups_by_bundle.items() if group.n_slices == 1
    ]
    sliced_trees = {
        group.tree_ids[0]: (bundle, group.n_slices)
        for bundle, group in groups_by_bundle.items()
        if group.n_slices > 1
    }
    schema = pa.schema(
        {
            "bundle": pa.int32(),
            "ward": pa.int64(),
            "n_rows": pa.int32(),
            "seats": pa.binary(),
            "codes": pa.binary(),
        }
    )

    def assign_bundles(columns: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        yield from zip(unsliced_bundles, itertools.repeat(np.arange(columns.shape[1])))
        for tree_id, top_subtree in itertools.chain.from_iterable(trunks):
            first_bundle, n_slices = sliced_trees[tree_id]
            slices = (Tree.from_bytes(top_subtree).leaves(columns) % n_slices).astype(
                np.min_scalar_type(n_slices)
            )
            yield from (
                (first_bundle + int(slices[rows[0]]), rows)
                for rows in _split_on_key_change(slices.argsort(kind="stable"), slices)
            )

    def build_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            columns = to_feature_matrix(batch.columns[1:], words)
            block_ids, row_indices = np.divmod(
                batch[0].to_numpy(), 1 << _ROW_INDEX_BITS
            )
            arrays = row_indices.astype(np.uint16), codec.pack(columns)
            for bundle, bundle_rows in assign_bundles(columns):
                payloads = [
                    (
                        bundle,
                        block_ids[rows[0]],
                        len(rows),
                        *(values.take(rows, axis=0).tobytes() for values in arrays),
                    )
                    for rows in _split_on_key_change(bundle_rows, block_ids)
                ]
                yield pa.record_batch(list(map(list, zip(*payloads))), schema=schema)

    return voters.mapInArrow(
        build_payloads,
        "bundle int, ward bigint, n_rows int, seats binary, codes binary",
    )


def _split_on_key_change(rows: np.ndarray, keys: np.ndarray) -> Iterable[np.ndarray]:
    """Split ``rows`` into consecutive runs with the same key."""
    return np.split(rows, np.flatnonzero(np.diff(keys[rows])) + 1)


def _batch_payloads(payloads: pa.Table) -> Iterator[tuple[list[int], list[bytes]]]:
    """Yield the row counts and encoded features of consecutive payloads, in batches of about ``BLOCK_ROWS`` rows."""
    sizes, codes, n_rows = [], [], 0
    for packed_indices, packed_codes in zip(payloads["seats"], payloads["codes"]):
        sizes.append(len(np.frombuffer(packed_indices.as_buffer(), np.uint16)))
        codes.append(packed_codes.as_py())
        if (n_rows := n_rows + sizes[-1]) >= BLOCK_ROWS:
            yield sizes, codes
            sizes, codes, n_rows = [], [], 0
    if sizes:
        yield sizes, codes


def _sum_block_votes(votes: pa.Table) -> pa.Table:
    totals = np.zeros(1 << _ROW_INDEX_BITS, np.int64)
    has_votes = np.zeros(1 << _ROW_INDEX_BITS, bool)
    for packed_indices, packed_votes in zip(votes["seats"], votes["votes"]):
        row_indices = np.frombuffer(packed_indices.as_py(), np.uint16).astype(np.intp)
        totals[row_indices] += np.frombuffer(packed_votes.as_py(), np.int64)
        has_votes[row_indices] = True
    first_row_id = votes["ward"][0].as_py() << _ROW_INDEX_BITS
    return pa.table(
        {
            "_voter": first_row_id + np.flatnonzero(has_votes),
            "_votes": totals[has_votes],
        }
    )
