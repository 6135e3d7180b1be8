"""Streaming jobs that score rows and requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull
from pyspark.sql.streaming import StreamingQuery

from riskflow.models.packaged import PackagedModel
from riskflow.operators.requests import (
    filter_accepted,
    deduplicate_attempts,
    parse_payloads,
    score_records,
)
from riskflow.operators.skew import repartition_if_small
from riskflow.session import cached
from riskflow.sources.versioned import WriteStep, VersionedTable
from riskflow.stores.ledger import filter_new_rows
from riskflow.streaming.batches import for_each_batch


def score_rows(
    df: DataFrame,
    model: PackagedModel,
    scores: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score incoming raw rows and append them to ``scores``. Results match batch scoring."""
    model.signature.check(df)
    return for_each_batch(
        df,
        lambda batch, step: scores.append(model.score(batch), step=step),
        checkpoint,
        interval,
    )


def score_request_stream(
    requests: DataFrame,
    models: DataFrame,
    responses: VersionedTable,
    quarantine: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score the records of each accepted attempt exactly once, and quarantine attempts with malformed payloads."""

    def score_batch(batch: DataFrame, step: WriteStep) -> None:
        with cached(batch):
            new_attempts = filter_new_rows(
                responses, deduplicate_attempts(batch), ["attempt_id"]
            )
            with cached(
                parse_payloads(repartition_if_small(new_attempts))
            ) as parsed_attempts:
                malformed_attempts = parsed_attempts.filter(isnull("records")).drop(
                    "records"
                )
                quarantine.append(
                    filter_new_rows(quarantine, malformed_attempts, ["attempt_id"]),
                    step=step,
                )
                responses.append(score_records(parsed_attempts, models), step=step)

    accepted_attempts = filter_accepted(requests).select(
        "attempt_id", "request_id", "model_uri", "payload"
    )
    return for_each_batch(accepted_attempts, score_batch, checkpoint, interval)
