"""Streaming aggregations of evaluation metrics per run and request volume per model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskflow.operators.metrics import binary_summary, is_binary
from riskflow.operators.ordered import newest_per_key
from riskflow.operators.requests import VOLUME_KEY, aggregate_hourly_volume
from riskflow.session import cached
from riskflow.sources.versioned import WriteStep, VersionedTable
from riskflow.stores.ledger import filter_new_rows
from riskflow.streaming.batches import for_each_batch


def fullest_metrics(metrics: DataFrame) -> DataFrame:
    """Merge ``track_metrics`` output by keeping each run's latest metrics, which have the highest row count."""
    return newest_per_key(metrics, ["run_id"], ["n_rows"])


def track_metrics(
    predictions: DataFrame,
    label_col: str,
    metrics: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each run's confusion matrix and metrics. The state store holds four counts per run."""

    def write_metrics(updates: DataFrame, step: WriteStep) -> None:
        if metrics.has_applied(step):
            # Consume the replayed batch anyway: Spark only commits a batch's state when the batch is read.
            updates.write.format("noop").mode("append").save()
        metrics.append(updates, step=step)

    running_metrics = binary_summary(
        predictions.filter(is_binary(label_col, "prediction")), label_col, ["run_id"]
    )
    return for_each_batch(
        running_metrics, write_metrics, checkpoint, interval, output_mode="update"
    )


def summed_volume(volume: DataFrame) -> DataFrame:
    """Merge ``track_volume`` output by summing per-batch counts into hourly totals."""
    count_cols = [name for name in volume.columns if name not in VOLUME_KEY]
    return volume.groupBy(*VOLUME_KEY).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def track_volume(
    requests: DataFrame,
    attempts: VersionedTable,
    volume: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Count each attempt exactly once in the hour it was sent, even with late or duplicate delivery.

    Each batch's new attempts are committed to ``attempts`` and then counted from that commit, so a
    failure between the two writes neither loses nor double-counts them.
    """

    def count_attempts(batch: DataFrame, step: WriteStep) -> None:
        with cached(batch.distinct()) as distinct_attempts:
            commit = attempts.append(
                filter_new_rows(attempts, distinct_attempts, ["attempt_id"]), step=step
            )
        volume.append(aggregate_hourly_volume(attempts.written_by(commit)), step=step)

    attempt_stream = requests.select(
        "attempt_id", "sent_at", "model_uri", "http_status"
    )
    return for_each_batch(attempt_stream, count_attempts, checkpoint, interval)
