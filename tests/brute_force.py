"""Brute-force reference implementations for checking library results on small test datasets."""

import itertools
import math
from statistics import fmean

import numpy as np


def roc_auc(labels, scores):
    """Compute ROC AUC by comparing every positive-negative pair."""
    labels = np.array(labels)
    scores = np.array(scores, dtype=float)
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float(np.mean((score_diffs > 0) + (score_diffs == 0) / 2))


def weighted_f1(labels, predictions):
    labels, predictions = np.array(labels), np.array(predictions)
    class_masks = [
        (labels == value, predictions == value) for value in np.unique(labels)
    ]
    return sum(
        actual.mean() * 2 * (actual & pred).sum() / (actual.sum() + pred.sum())
        for actual, pred in class_masks
    )


def fit_logistic_newton(features, labels, l2_penalty):
    """Fit L2-regularized logistic regression with Newton's method; return the weights followed by the intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([l2_penalty] * features.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probabilities * (1 - probabilities)) @ design + ridge
        weights -= np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + ridge @ weights
        )
    return weights


def find_leaf_index(nodes, row):
    """Traverse a decision tree and return the index of the leaf that ``row`` reaches."""
    node_index = 0
    while (node := nodes[node_index]).get("feature"):
        value = row[node["feature"]]
        goes_left = (
            value in node["categories"]
            if isinstance(value, str)
            else value <= node["threshold"]
        )
        node_index = node["left_node" if goes_left else "right_node"]
    return node_index


def forest_probability(trees, row):
    leaves = [nodes[find_leaf_index(nodes, row)] for nodes in trees]
    return fmean(leaf["n1"] / (leaf["n0"] + leaf["n1"]) for leaf in leaves)


def shapley_values(predict_fn, row, background, features):
    """Compute exact Shapley values from each feature's weighted marginal contribution to every coalition."""
    n = len(features)
    values = {
        frozenset(subset): fmean(
            predict_fn(baseline | {name: row[name] for name in subset})
            for baseline in background
        )
        for size in range(n + 1)
        for subset in itertools.combinations(features, size)
    }
    return {
        name: sum(
            (values[s | {name}] - values[s]) / (n * math.comb(n - 1, len(s)))
            for s in values
            if name not in s
        )
        for name in features
    }


def replay_registry_stages(events):
    """Replay deduplicated events in order and return the stage of every remaining model version."""
    stages = {}
    for event in sorted(
        {e["event_id"]: e for e in events}.values(),
        key=lambda e: (e["event_ts"], e["event_id"]),
    ):
        event_type, key = event["event_type"], (
            event["model_name"],
            event["model_version"],
        )
        model_versions = [version for version in stages if version[0] == key[0]]
        if event_type == "MODEL_VERSION_CREATED" and key[1] is not None:
            stages[key] = "None"
        elif (
            event_type == "MODEL_VERSION_TRANSITIONED_STAGE"
            and key in stages
            and event["to_stage"] is not None
        ):
            if event["archive_existing"]:
                stages |= {
                    version: "Archived"
                    for version in model_versions
                    if stages[version] == event["to_stage"]
                }
            stages[key] = event["to_stage"]
        elif event_type == "MODEL_VERSION_DELETED":
            stages.pop(key, None)
        elif event_type == "REGISTERED_MODEL_DELETED":
            stages = {
                version: stage
                for version, stage in stages.items()
                if version not in model_versions
            }
    return stages
