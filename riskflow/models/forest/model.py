"""Random forest scoring and feature importances."""

from __future__ import annotations

import itertools
import math
import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    flatten,
    get,
    inline,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    row_number,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from riskflow.functions.hashing import fingerprint
from riskflow.functions.literals import constant_array
from riskflow.functions.numeric import is_finite
from riskflow.limits import MAX_BROADCAST_NODES
from riskflow.models.forest.compression import (
    expand_pieces,
    is_compressed,
    summarize_subtrees,
)
from riskflow.models.forest.splitting import gini_gain
from riskflow.models.forest.tops import SplitEvaluator
from riskflow.models.forest.trees import (
    NODE_BYTES,
    TOP_SUBTREE_ID,
    Tree,
    to_feature_matrix,
    assemble_trees,
)
from riskflow.models.forest.voting import (
    VOTE_UNIT,
    RowCodec,
    TreeGroup,
    pack_bundles,
    sum_votes,
    tree_votes,
)
from riskflow.operators.blocks import BroadcastParts, rebatch
from riskflow.operators.columns import is_complete
from riskflow.operators.skew import lookup_join
from riskflow.session import write_through

# Approximate ratio of a node's memory footprint in a table to its footprint in a broadcast.
_TABLE_OVERHEAD = 4
_MIN_NODES_PER_TASK = 10_000

# Rows are shuffled once per bundle, so bundles grow up to the broadcast limit as long as each core gets this many.
_BUNDLES_PER_CORE = 2


@dataclass(frozen=True, eq=False)
class Forest:
    """A random forest over ``features``, backed by a ``stored`` table of optionally compressed subtrees."""

    stored: DataFrame
    features: list[str]

    @cached_property
    def pieces(self) -> DataFrame:
        """The decompressed subtrees as ``tree_id, stem, nodes``, for querying the tree structure."""
        return expand_pieces(self.stored) if is_compressed(self.stored) else self.stored

    @cached_property
    def outline(self) -> list[Row]:
        """Per-tree summaries sorted by tree id: total node count, top subtree node count and split categories."""
        summary_df = (
            summarize_subtrees(self.stored)
            .groupBy("tree_id")
            .agg(
                F.sum("n_nodes").alias("n_nodes"),
                F.sum(
                    when(col("stem") == TOP_SUBTREE_ID, col("n_nodes")).otherwise(0)
                ).alias("n_trunk_nodes"),
                flatten(collect_set("words")).alias("words"),
            )
        )
        return sorted(summary_df.collect())

    @cached_property
    def words(self) -> list[str]:
        """The sorted vocabulary of categories used by the forest's splits."""
        return sorted(
            {
                category
                for tree in self.outline
                for category in tree.words
                if category is not None
            }
        )

    @cached_property
    def shared_trees(self) -> BroadcastParts:
        """The forest as size-bounded broadcasts of ``(tree_id, bytes)`` pairs. A large tree spans several parts."""
        return self._share(self.stored, self._parts(self.outline, "n_nodes"))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` (the class 1 probability averaged over the trees) and ``prediction`` columns.

        Both are null for a row with a null, NaN or infinite feature. The forest is broadcast if it fits the limit.
        Otherwise at most the top subtrees are broadcast, and the features are shuffled to bundles of subtrees.
        """
        is_valid = is_complete(df, self.features)
        if self._n_nodes <= self._nodes_per_broadcast:
            votes_df = df.withColumn("_votes", self._votes_of(self.features)[0])
        else:
            votes_df = self._vote_by_shuffle(df, is_valid)
        return _with_prediction(votes_df, is_valid, lit(len(self.outline)))

    def predict(self, feature_values: Mapping[str, Column]) -> Column:
        """Predict the class for numeric ``feature_values`` with a vectorised UDF.

        A column expression cannot shuffle, so the whole forest is broadcast in parts and every task reads all of
        it. Use ``score`` for a forest that does not fit in one broadcast.
        """
        feature_cols = [feature_values[name].alias(name) for name in self.features]
        probability = try_divide(
            self._votes_of(feature_cols)[0] * VOTE_UNIT, lit(len(self.outline))
        )
        return when(
            reduce(operator.and_, map(is_finite, feature_cols)), probability > 0.5
        ).cast("int")

    def importances(self) -> DataFrame:
        """Return ``feature, importance, importance_rank`` for each of the forest's features."""
        subtrees_df = self.pieces.withColumn("model_uri", lit(""))
        return feature_importances(subtrees_df, self.features).drop("model_uri")

    @property
    def _n_nodes(self) -> int:
        return sum(tree.n_nodes for tree in self.outline)

    @property
    def _nodes_per_table(self) -> int:
        """The maximum number of nodes that one process holds in table format."""
        return math.ceil(self._nodes_per_broadcast / _TABLE_OVERHEAD)

    @cached_property
    def _nodes_per_broadcast(self) -> int:
        """The maximum number of nodes per broadcast. Each category adds a byte per node, lowering the limit."""
        return max(
            1,
            MAX_BROADCAST_NODES.of(self.stored.sparkSession)
            * NODE_BYTES
            // (NODE_BYTES + len(self.words)),
        )

    def _parts(self, tree_summaries: Sequence[Row], size: str) -> list[TreeGroup]:
        """Group trees into broadcast parts using the node counts in the ``size`` column of their summaries."""
        return _group_trees(
            tree_summaries, size, self._nodes_per_broadcast, self._nodes_per_table
        )

    def _share(
        self, subtrees_df: DataFrame, parts: Sequence[TreeGroup]
    ) -> BroadcastParts:
        return BroadcastParts(
            subtrees_df.sparkSession, self._fetch(subtrees_df, parts) if parts else []
        )

    def _fetch(
        self, subtrees_df: DataFrame, parts: Sequence[TreeGroup]
    ) -> Iterator[list[tuple[int, bytes]]]:
        """Yield the serialized trees of each part. Serialization runs on the executors unless the forest is small."""
        if self._n_nodes <= self._nodes_per_table:
            table = subtrees_df.select("tree_id", "stem", "nodes").toArrow()
            yield [
                (tree_id, tree.to_bytes())
                for tree_id, tree in assemble_trees(table, self.features, self.words)
            ]
            return
        bundles_df = self._pack(subtrees_df, parts)
        rows = bundles_df.repartitionById(
            sum(group.n_slices for group in parts), "bundle"
        ).toLocalIterator()
        for _, part in itertools.groupby(rows, operator.attrgetter("bundle")):
            yield sorted((row.tree_id, row.tree) for row in part)

    def _pack(
        self, subtrees_df: DataFrame, tree_groups: Sequence[TreeGroup]
    ) -> DataFrame:
        """Serialize subtrees into bundles. Each task sorts its input, so the task count scales with the node count."""
        n_tasks = math.ceil(
            self._n_nodes / max(self._nodes_per_table, _MIN_NODES_PER_TASK)
        )
        return pack_bundles(
            subtrees_df, tree_groups, self.features, self.words, n_tasks
        )

    def _votes_of(
        self,
        feature_cols: Sequence[Column | str],
        model_by_tree: Mapping[int, int] | None = None,
    ) -> Column:
        """Return an array of vote totals per model. ``model_by_tree`` maps tree ids to array indices (default 0).

        No shuffle is needed, and only the feature columns are sent to the Python workers.
        """
        broadcast_parts, vocabulary, model_by_tree = (
            self.shared_trees,
            self.words,
            model_by_tree or {},
        )
        n_models = max(model_by_tree.values(), default=0) + 1

        @arrow_udf("array<bigint>")
        def compute_votes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in rebatch(batches):
                evaluator = SplitEvaluator(
                    to_feature_matrix(batch.flatten(), vocabulary)
                )
                totals = np.zeros((n_models, len(batch)), np.int64)
                for part in broadcast_parts:
                    for tree_id, tree_bytes in part:
                        totals[model_by_tree.get(tree_id, 0)] += tree_votes(
                            Tree.from_bytes(tree_bytes), evaluator
                        )
                yield pa.ListArray.from_arrays(
                    np.arange(0, totals.size + 1, n_models, np.int32), totals.T.ravel()
                )

        return compute_votes(struct(*feature_cols))

    def _vote_by_shuffle(self, df: DataFrame, is_valid: Column) -> DataFrame:
        """Score deduplicated feature vectors against each bundle, then join the vote totals back to ``df`` once."""
        join_keys = fingerprint(self.features)
        distinct_df = df.filter(is_valid).select(*self.features).distinct()
        features_df = write_through(
            distinct_df.select(monotonically_increasing_id().alias("_voter"), "*")
        )

        n_bundles = _BUNDLES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
        nodes_per_bundle = min(
            max(self._n_nodes // n_bundles, self._nodes_per_table),
            self._nodes_per_broadcast,
        )
        tree_groups = _group_trees(
            self.outline, "n_nodes", nodes_per_bundle, self._nodes_per_table
        )
        sliced_tree_ids = {
            group.tree_ids[0] for group in tree_groups if group.n_slices > 1
        }
        parts = self._parts(
            [tree for tree in self.outline if tree.tree_id in sliced_tree_ids],
            "n_trunk_nodes",
        )
        top_subtrees = self._share(
            self.stored.filter(col("stem") == TOP_SUBTREE_ID), parts
        )
        codec = RowCodec.of(self.stored, self.features, self.words)
        votes_df = sum_votes(
            features_df,
            self._pack(self.stored, tree_groups),
            tree_groups,
            top_subtrees,
            codec,
            self.words,
        )
        totals_df = write_through(
            features_df.withColumns(join_keys)
            .join(votes_df, "_voter")
            .select(*join_keys, "_votes")
        )
        return lookup_join(df.withColumns(join_keys), totals_df, list(join_keys)).drop(
            *join_keys
        )


def saved_forest(
    trees_df: DataFrame, model_uri: str, features: Sequence[str]
) -> Forest:
    """Load the forest for ``model_uri`` from a table of whole saved trees. An unknown URI gives an empty forest."""
    return _as_forest(trees_df.filter(col("model_uri") == model_uri), features)


def score_saved_forests(
    df: DataFrame, trees_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Like ``Forest.score``, but for every ``model_uri`` in a table of whole saved trees, scanning ``df`` once."""
    forests = trees_df.groupBy("model_uri").agg(collect_list("tree_id")).collect()
    model_by_tree = {
        tree_id: index
        for index, (_, tree_ids) in enumerate(forests)
        for tree_id in tree_ids
    }
    model_uris = constant_array([uri for uri, _ in forests], "string")
    tree_counts = constant_array([len(tree_ids) for _, tree_ids in forests], "int")
    votes = F.slice(
        _as_forest(trees_df, features)._votes_of(features, model_by_tree),
        1,
        len(forests),
    )
    flagged_df = df.withColumn("_complete", is_complete(df, features))
    votes_df = flagged_df.select("*", posexplode(votes).alias("_at", "_votes"))
    scored_df = _with_prediction(votes_df, col("_complete"), tree_counts[col("_at")])
    return scored_df.withColumn("model_uri", model_uris[col("_at")]).drop(
        "_complete", "_at"
    )


def feature_importances(subtrees_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the mean normalized impurity decrease per ``model_uri`` and feature, ignoring trees with no gain."""

    def compute_split_gain(node: Column) -> Column:
        children = (get("nodes", node[side]) for side in ("left_node", "right_node"))
        counts = (
            child[field].cast("double") for child in children for field in ("n0", "n1")
        )
        return struct(
            node["feature"].alias("feature"), gini_gain(*counts).alias("gain")
        )

    gains = (
        zeroifnull(F.sum(when(col("feature") == name, col("gain"))))
        for name in features
    )
    importances = (
        zeroifnull(avg(try_divide(col("gains")[i], "total")))
        for i in range(len(features))
    )
    rank_window = Window.partitionBy("model_uri").orderBy(desc("importance"), "feature")
    return (
        subtrees_df.select(
            "model_uri", "tree_id", inline(transform("nodes", compute_split_gain))
        )
        .groupBy("model_uri", "tree_id")
        .agg(array(*gains).alias("gains"), F.sum("gain").alias("total"))
        .groupBy("model_uri")
        .agg(
            map_from_arrays(
                constant_array(features, "string"), array(*importances)
            ).alias("shares")
        )
        .select("model_uri", explode("shares").alias("feature", "importance"))
        .withColumn("importance_rank", row_number().over(rank_window))
    )


def _as_forest(trees_df: DataFrame, features: Sequence[str]) -> Forest:
    return Forest(
        trees_df.select("tree_id", lit(0).alias("stem"), "nodes"), list(features)
    )


def _with_prediction(
    votes_df: DataFrame, is_valid: Column, n_trees: Column
) -> DataFrame:
    probability = when(is_valid, try_divide(col("_votes") * VOTE_UNIT, n_trees))
    scored_df = votes_df.withColumn("probability", probability).drop("_votes")
    return scored_df.withColumn("prediction", (col("probability") > 0.5).cast("int"))


def _group_trees(
    tree_summaries: Sequence[Row], size: str, max_nodes: int, max_slice_nodes: int
) -> list[TreeGroup]:
    """Group consecutive trees up to ``max_nodes``. A tree over ``max_slice_nodes`` is sliced in its own group."""
    groups: list[TreeGroup] = []
    n_group_nodes = math.inf
    for tree in tree_summaries:
        n_lower_nodes = tree[size] - tree.n_trunk_nodes if tree.n_trunk_nodes else 0
        n_slices = max(1, math.ceil(n_lower_nodes / max_slice_nodes))
        if (n_group_nodes := n_group_nodes + tree[size]) > max_nodes or max(
            n_slices, groups[-1].n_slices
        ) > 1:
            groups.append(TreeGroup([], n_slices))
            n_group_nodes = tree[size]
        groups[-1].tree_ids.append(tree.tree_id)
    return groups
