"""Streaming jobs over registry events: stage tracking, job triggers, and retraining on stage transitions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, format_string, lit, md5, struct, when
from pyspark.sql.streaming import StreamingQuery

from riskflow.operators import registry as feed
from riskflow.operators.hooks import (
    TRIGGER_KEY,
    active_subscriptions,
    build_hook_triggers,
)
from riskflow.operators.ordered import newest_per_key
from riskflow.operators.runs import FINISHED
from riskflow.session import cached
from riskflow.sources.versioned import WriteStep, VersionedTable
from riskflow.stores.ledger import filter_new_rows
from riskflow.stores.run_log import Run
from riskflow.stores.workspace import Workspace
from riskflow.streaming.batches import for_each_batch


def newest_stage(stages: DataFrame) -> DataFrame:
    """Merge ``track_stages`` output by keeping the latest stage of each model version."""
    return newest_per_key(stages, feed.VERSION_KEY, feed.EVENT_ORDER_COLUMNS)


def track_stages(
    events: DataFrame,
    stages: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Track the latest stage set directly on each model version, in a table merged with ``newest_stage``."""
    stage = (
        when(feed.is_event_type(feed.CREATED), feed.NO_STAGE)
        .when(feed.is_event_type(feed.VERSION_DELETED), feed.DELETED)
        .when(feed.is_event_type(feed.TRANSITIONED), col("to_stage"))
    )
    stage_events = events.select(
        *feed.VERSION_KEY, stage.alias("stage"), "event_id", "event_ts"
    )
    changes = stage_events.dropna(subset=["model_version", "stage"])
    return for_each_batch(
        changes,
        lambda batch, step: stages.append(batch, step=step),
        checkpoint,
        interval,
    )


def fire_triggers(
    events: DataFrame,
    hooks: DataFrame,
    triggers: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
    act: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Append one trigger per stage transition and active hook, even with late or duplicate events.

    The ``act`` callback receives each batch's new triggers before they are committed. It may receive
    them again after a restart, so it must be idempotent.
    """
    subscriptions = active_subscriptions(hooks)

    def write_triggers(batch: DataFrame, step: WriteStep) -> None:
        with cached(build_hook_triggers(batch, subscriptions)) as batch_triggers:
            new_triggers = filter_new_rows(triggers, batch_triggers, TRIGGER_KEY)
            if act:
                act(new_triggers)
            triggers.append(new_triggers, step=step)

    transitions = events.filter(feed.is_event_type(feed.TRANSITIONED)).drop(
        "source_uri", "description"
    )
    return for_each_batch(transitions, write_triggers, checkpoint, interval)


def trigger_run_id() -> Column:
    """Derive a deterministic run ID from the trigger key, so replayed triggers can be deduplicated."""
    return md5(concat_ws("/", *TRIGGER_KEY))


def retrain(
    workspace: Workspace,
    model_name: str,
    train_fn: Callable[[Run], None],
    triggers: DataFrame,
) -> None:
    """Idempotently log one run and register one new version of ``model_name`` per trigger.

    The model is trained once: ``train_fn`` logs to a parent run, and each trigger's child run inherits the results.
    """
    requested_runs = triggers.select(trigger_run_id().alias("run_id"), *TRIGGER_KEY)
    new_runs = filter_new_rows(workspace.runs.table, requested_runs, ["run_id"])
    if not new_runs.isEmpty():
        with workspace.runs.start_run("shared_fit", model_name) as training_run:
            train_fn(training_run)
        parent = training_run.closed(FINISHED)
        overrides = {
            "run_id": col("run_id"),
            "parent_run_id": lit(training_run.run_id),
            "run_name": format_string("event %d, hook %d", *TRIGGER_KEY),
            "registered_model_name": lit(model_name),
        }
        children = new_runs.withColumn("parent", parent.select(struct("*")).scalar())
        workspace.runs.append(
            children.select(
                *(overrides.get(c, col("parent")[c]).alias(c) for c in parent.columns)
            )
        )
    workspace.registry.register_pending(workspace.runs.read(model_name))
