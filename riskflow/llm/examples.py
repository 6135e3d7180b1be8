"""Bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

MAX_EXAMPLES = 20_000


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_examples`` ids in ``labels``, sampled by hash.

    Labels other than 0 and 1, null or unknown ids, and ids with conflicting labels are ignored. Duplicate labels
    count once. ``max_examples`` also caps the size of the broadcast used to avoid shuffling the texts.
    """
    valid_labels = labels.select("doc_id", col("label").try_cast("double")).filter(
        "label IN (0, 1)"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    matched_labels = consistent_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return examples.withColumn("label", col("label").cast("int"))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
