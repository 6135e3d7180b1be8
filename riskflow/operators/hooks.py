"""Match registry events to the hooks that subscribe to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, lit, lower

from riskflow.operators.registry import TRANSITIONED
from riskflow.operators.skew import lookup_join

TRIGGER_KEY = ("event_id", "hook_id")


def active_subscriptions(hooks: DataFrame, event_type: str = TRANSITIONED) -> DataFrame:
    """Return the active hooks for ``event_type``. Only the job ID is read from the job spec, never the token."""
    is_subscribed = (lower("status") == "active") & array_contains(
        "event_types", event_type
    )
    return hooks.filter(is_subscribed).select(
        "hook_id",
        "model_name",
        lit(event_type).alias("event_type"),
        "created_at",
        "job_spec.job_id",
    )


def build_hook_triggers(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one trigger per event and matching subscription that existed at the event time."""
    deduplicated_events = events.dropDuplicates(["event_id"])
    return (
        lookup_join(
            deduplicated_events,
            subscriptions,
            ["model_name", "event_type"],
            "inner",
            keys=events,
        )
        .filter(col("created_at") <= col("event_ts"))
        .select(
            *TRIGGER_KEY,
            "model_name",
            "model_version",
            "to_stage",
            "event_ts",
            "job_id",
        )
    )
