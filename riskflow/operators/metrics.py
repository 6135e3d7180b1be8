"""Classification metrics, computed over a whole DataFrame or per group (e.g. run or segment).

All metrics pre-aggregate before the shuffle, so groups can be of any size. They read the columns
``prediction`` (predicted class) and ``score`` (probability of class 1) along with the given label column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    ln,
    map_from_entries,
    rint,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from riskflow.operators.ordered import look_back
from riskflow.operators.skew import build_hot_key_predicate, lookup_join
from riskflow.session import materialize

# Probabilities are clipped to this lower bound when computing log loss.
LOG_LOSS_FLOOR = 1e-15

_ROC_BINS = 1_024


def is_binary(*columns: str) -> Column:
    """Return a predicate that is true when every given column is 0 or 1."""
    return expr(" AND ".join(f"{name} IN (0, 1)" for name in columns))


def confusion_matrix(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` per (label, prediction) pair and its share of the rows with that label."""
    share = col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*by, label))
    return _count_class_pairs(df, label, by).withColumn("label_share", share)


def outcome_counts(label: str) -> list[Column]:
    """Build ``tp, fp, fn, tn`` aggregates with 1 as the positive class. Rows with non-binary values are ignored."""
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return [
        expr(f"count_if({label} = {actual} AND prediction = {predicted}) AS {name}")
        for name, (actual, predicted) in outcomes.items()
    ]


def with_binary_rates(counts: DataFrame) -> DataFrame:
    """Add ``n_rows``, ``n_errors`` and binary classification metrics derived from ``tp, fp, fn, tn``."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    n_rows, n_errors = tp + fp + fn + tn, fp + fn
    return counts.withColumns(
        {
            "n_rows": n_rows,
            "n_errors": n_errors,
            "accuracy": try_divide(tp + tn, n_rows),
            "f1_score": zeroifnull(try_divide(2 * tp, 2 * tp + n_errors)),
            "auc_roc_score": (try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2,
            "log_loss": try_divide(n_errors * -math.log(LOG_LOSS_FLOOR), n_rows),
        }
    )


def binary_summary(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, accuracy, positive-class F1, ROC AUC and log loss from 0/1 predictions."""
    return with_binary_rates(df.groupBy(*by).agg(*outcome_counts(label)))


def class_report(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 for each class in the labels or predictions; 0 where undefined."""
    n_rows, zero = col("n_rows"), lit(0)
    n_correct = when(col(label) == col("prediction"), n_rows).otherwise(0)

    def build_counts(
        class_col: str, support: Column, predicted: Column, correct: Column
    ) -> Column:
        fields = {
            "class_label": col(class_col),
            "labelled": support,
            "predicted": predicted,
            "right": correct,
        }
        return struct(*(column.alias(name) for name, column in fields.items()))

    class_counts = array(
        build_counts(label, n_rows, zero, n_correct),
        build_counts("prediction", zero, n_rows, zero),
    )
    support, predicted, correct = map(F.sum, ("labelled", "predicted", "right"))
    return (
        _count_class_pairs(df, label, by)
        .select(*by, inline(class_counts))
        .groupBy(*by, "class_label")
        .agg(
            support.alias("n_labelled"),
            predicted.alias("n_predicted"),
            zeroifnull(try_divide(correct, predicted)).alias("precision"),
            zeroifnull(try_divide(correct, support)).alias("recall"),
            (2 * correct / (support + predicted)).alias("f1"),
        )
    )


def class_weighted_metrics(
    df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute average precision, recall and F1 across classes, weighted by support."""
    support = col("n_labelled")
    means = (
        (F.sum(col(n) * support) / F.sum(support)).alias(f"weighted_{n}")
        for n in ("precision", "recall", "f1")
    )
    grouped_report = class_report(df, label, by).groupBy(*by)
    return grouped_report.agg(
        F.sum(support).alias("n_rows"), count_if(support > 0).alias("n_classes"), *means
    )


def clipped_log_loss(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean log loss and valid row count for both the 0/1 predictions and the scores."""

    def compute_loss(probability: Column, is_valid: Column) -> Column:
        true_class_prob = when(col(label) == 1, probability).otherwise(1 - probability)
        return when(is_valid, 0 - ln(greatest(true_class_prob, lit(LOG_LOSS_FLOOR))))

    prediction_loss = compute_loss(
        col("prediction").cast("double"), is_binary(label, "prediction")
    )
    score_loss = compute_loss(col("score"), _has_valid_label_and_score(label))
    return df.groupBy(*by).agg(
        count(prediction_loss).alias("n_hard"),
        avg(prediction_loss).alias("log_loss_hard"),
        count(score_loss).alias("n_scored"),
        avg(score_loss).alias("log_loss_score"),
    )


def exact_roc_area(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC: the fraction of correctly ranked positive-negative pairs, with ties counting half.

    To avoid enumerating pairs, the positives at each distinct score are weighted by the lower-scoring negatives.
    """
    score_counts = _label_counts_by_score(df, label, by, col("score"))
    sliced = not by or build_hot_key_predicate(df, by)
    return _roc_area_from_counts(score_counts, by, sliced).drop("max_error")


def approximate_roc_area(
    df: DataFrame, label: str, by: Sequence[str], tolerance: float
) -> DataFrame:
    """Estimate ROC AUC to within ``tolerance`` from a fixed-size histogram of each group's scores.

    Only pairs in the same bin can be misranked, which bounds the error. The few groups whose scores
    are too tightly clustered to meet the tolerance fall back to the exact computation.
    """
    bins = _label_counts_by_score(df, label, by, floor(col("score") * _ROC_BINS))
    estimates = materialize(_roc_area_from_counts(bins, by, sliced=False))
    needs_exact = zeroifnull("max_error") >= tolerance
    fallback_groups = estimates.filter(needs_exact).select(*by)
    valid_estimates = estimates.filter(~needs_exact).drop("max_error")
    if fallback_groups.isEmpty():
        return valid_estimates
    return valid_estimates.unionByName(
        exact_roc_area(lookup_join(df, fallback_groups, by, "left_semi"), label, by)
    )


def roc_points(
    df: DataFrame, label: str, by: Sequence[str] = (), n_steps: int = 100
) -> DataFrame:
    """Compute true and false positive counts and rates at each threshold ``step / n_steps`` from 0 to 1."""
    score = col("score")
    # Floating-point error can push the product across an integer, so compare against the threshold itself.
    nearest_step = rint(score * n_steps)
    max_step = (
        when(score >= nearest_step / n_steps, nearest_step)
        .otherwise(nearest_step - 1)
        .cast("int")
    )
    step_counts = _label_counts_by_score(
        df.filter(_has_valid_label_and_score(label)), label, by, max_step
    )
    entries = collect_list(struct("level", struct("positives", "negatives")))
    steps = (
        step_counts.groupBy(*by)
        .agg(map_from_entries(entries).alias("histogram"))
        .withColumn("step", explode(sequence(lit(0), lit(n_steps))))
        .select(*by, "step", col("histogram")[col("step")].alias("at_step"))
    )
    running_window = Window.partitionBy(*by).orderBy(desc("step"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    positives, negatives = (
        F.sum(zeroifnull(f"at_step.{name}")) for name in ("positives", "negatives")
    )
    return steps.select(
        *by,
        "step",
        positives.over(running_window).alias("tp"),
        negatives.over(running_window).alias("fp"),
        try_divide(positives.over(running_window), positives.over(full_window)).alias(
            "true_positive_rate"
        ),
        try_divide(negatives.over(running_window), negatives.over(full_window)).alias(
            "false_positive_rate"
        ),
    )


def precision_recall_points(
    df: DataFrame, label: str, by: Sequence[str] = (), n_steps: int = 100
) -> DataFrame:
    """Compute positive-class precision and recall at the ``roc_points`` thresholds; null where undefined."""
    n_predicted_positive = col("tp") + col("fp")
    return roc_points(df, label, by, n_steps).select(
        *by,
        "step",
        n_predicted_positive.alias("n_flagged"),
        try_divide("tp", n_predicted_positive).alias("precision"),
        col("true_positive_rate").alias("recall"),
    )


def _has_valid_label_and_score(label: str) -> Column:
    return is_binary(label) & col("score").between(0, 1)


def _count_class_pairs(df: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    pairs = df.dropna(subset=[label, "prediction"]).groupBy(*by, label, "prediction")
    return pairs.agg(count("*").alias("n_rows"))


def _label_counts_by_score(
    df: DataFrame, label: str, by: Sequence[str], score_bin: Column
) -> DataFrame:
    """Count positives and negatives per score bin. Invalid rows go to a null bin so their group is retained."""
    is_valid = _has_valid_label_and_score(label)
    return df.groupBy(*by, when(is_valid, score_bin).alias("level")).agg(
        count_if(is_valid & (col(label) == 1)).alias("positives"),
        count_if(is_valid & (col(label) == 0)).alias("negatives"),
        (F.min("score") < F.max("score")).alias("is_mixed"),
    )


def _roc_area_from_counts(
    counts: DataFrame, by: Sequence[str], sliced: Column | bool
) -> DataFrame:
    cumulative_counts = look_back(
        counts,
        by,
        ["level"],
        total={"negatives_below": col("negatives")},
        sliced=sliced,
    )
    positives = col("positives").cast("double")
    tie_correction = positives * col("negatives") / 2
    n_pairs = F.sum(positives) * F.sum("negatives")
    return cumulative_counts.groupBy(*by).agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        try_divide(
            F.sum(positives * col("negatives_below") + tie_correction), n_pairs
        ).alias("roc_auc"),
        try_divide(F.sum(when(col("is_mixed"), tie_correction)), n_pairs).alias(
            "max_error"
        ),
    )
