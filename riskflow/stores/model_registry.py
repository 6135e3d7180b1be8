"""A model registry backed by an append-only event table, with hooks that subscribe to its events."""

from __future__ import annotations

import time
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from riskflow.functions.model_uris import (
    LATEST,
    run_uri,
    parse_version_number,
    version_order,
)
from riskflow.operators import registry as feed
from riskflow.operators.ordered import with_row_number
from riskflow.schemas import TABLE_SCHEMAS
from riskflow.sources.tables import create_local_df
from riskflow.sources.versioned import VersionedTable


class RegistryError(ValueError):
    """Raised when a model or version does not exist, or its state does not allow the change."""


class _HighWaterMark(NamedTuple):
    """The maximum event ID and timestamp, stored in each commit so that appending an event needs no scan."""

    event_id: int
    micros: int

    def as_tags(self) -> dict[str, str]:
        return {name: str(value) for name, value in self._asdict().items()}


class ModelRegistry:
    """Event-sourced registry under ``root``. Each change is validated against prior events, then appended."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._events = VersionedTable(spark, f"{root}/events")
        self._hooks = VersionedTable(spark, f"{root}/hooks")

    def events(self, name: str | None = None) -> DataFrame:
        """Return all events, optionally filtered by model name."""
        events = self._read(self._events, "registry_events")
        return events if name is None else events.filter(col("model_name") == name)

    def import_history(self, events: DataFrame) -> None:
        """Bootstrap from another registry's events. No-op if the event table already exists."""
        if not self._events.exists():
            max_event_id, max_micros = events.agg(
                F.max("event_id"), unix_micros(F.max("event_ts"))
            ).first()
            self._events.create(
                events,
                tags=_HighWaterMark(max_event_id or 0, max_micros or 0).as_tags(),
            )

    def versions(self, name: str | None = None) -> DataFrame:
        """Return the state of every version ever created, optionally filtered by model name."""
        return feed.get_version_states(self.events(name))

    def get_version(self, name: str, selector: str = LATEST) -> Row:
        """Return the highest live version matching ``selector``: a version number, a stage or ``latest``."""
        if version_row := find_version(self.events(), name, selector):
            return version_row
        raise RegistryError(f"{name} has no version for {selector!r}")

    def source_of(self, name: str, selector: str = LATEST) -> str | None:
        """Return the source URI of the version that ``get_version`` resolves to."""
        version_row = (
            self._require(name, selector)
            if selector.isdigit()
            else self.get_version(name, selector)
        )
        return version_row.source_uri

    def register(self, name: str, source_uri: str) -> str:
        """Create the model's next version and return its number. Version numbers are never reused.

        If the most recently created version has the same source URI and still exists, it is returned
        instead. This makes registration idempotent when an interrupted job is retried.
        """
        creation_order = when(
            feed.is_event_type(feed.CREATED), struct(*feed.EVENT_ORDER_COLUMNS)
        )
        latest_creation = max_by(struct("source_uri", "model_version"), creation_order)
        max_version, latest = (
            self.events(name)
            .agg(F.max(parse_version_number(col("model_version"))), latest_creation)
            .first()
        )
        if (
            latest
            and latest.source_uri == source_uri
            and self._live_creation(name, latest.model_version)
        ):
            return latest.model_version
        version = str((max_version or 0) + 1)
        self._record(feed.CREATED, name, model_version=version, source_uri=source_uri)
        return version

    def register_pending(
        self, runs: DataFrame, artifact_path: str = "model"
    ) -> DataFrame:
        """Register the model at ``artifact_path`` for every finished run pending registration, in one atomic write.

        Returns ``run_id, model_name, model_version`` for those runs; a repeated call returns no rows.
        """
        pending_df = feed.assign_pending_versions(runs, self.events())
        sequenced_df = with_row_number(
            pending_df, ["model_name", version_order(col("model_version"))], "sequence"
        )
        event_columns = {
            "event_type": lit(feed.CREATED),
            "source_uri": run_uri(col("run_id"), lit(artifact_path)),
        }
        self._append(sequenced_df.withColumns(event_columns), sequenced_df.count())
        return sequenced_df.drop("sequence")

    def describe_model(self, name: str, description: str) -> None:
        """Set the model-level description."""
        self._require(name)
        self._record(feed.MODEL_DESCRIBED, name, description=description)

    def describe_version(self, name: str, version: str, description: str) -> None:
        """Set the description of a model version."""
        self._require(name, version)
        self._record(
            feed.VERSION_DESCRIBED, name, model_version=version, description=description
        )

    def transition(
        self, name: str, version: str, stage: str, archive_existing: bool = False
    ) -> None:
        """Transition a version to ``stage``; with ``archive_existing``, archive other versions in that stage."""
        if stage not in feed.STAGES:
            raise RegistryError(
                f"{stage!r} is not one of the stages {', '.join(feed.STAGES)}"
            )
        self._require(name, version)
        self._record(
            feed.TRANSITIONED,
            name,
            model_version=version,
            to_stage=stage,
            archive_existing=archive_existing,
        )

    def delete_version(self, name: str, version: str) -> None:
        """Delete a version. It must be archived first."""
        if self.get_version(name, version).stage != feed.ARCHIVED:
            raise RegistryError(
                f"archive version {version} of {name} before deleting it"
            )
        self._record(feed.VERSION_DELETED, name, model_version=version)

    def delete_model(self, name: str) -> None:
        """Delete a model. All of its versions must be archived first."""
        self._require(name)
        if (
            unarchived := feed.get_live_versions(self.events(name))
            .filter(col("stage") != feed.ARCHIVED)
            .first()
        ):
            raise RegistryError(
                f"archive version {unarchived.model_version} of {name} before deleting the model"
            )
        self._record(feed.MODEL_DELETED, name)

    def last_event_id(self) -> int:
        """Return the latest event ID, or 0 if the registry is empty."""
        return self._head().event_id

    def hooks(self) -> DataFrame:
        """Return all registered hooks."""
        return self._read(self._hooks, "registry_hooks")

    def create_hook(
        self,
        name: str,
        job_id: str,
        event_types: Sequence[str] = (feed.TRANSITIONED,),
        description: str | None = None,
        status: str = "Active",
    ) -> int:
        """Subscribe a job to a model's future events and return the hook ID. No credentials are stored."""
        hook_id = self.hooks().agg(zeroifnull(F.max("hook_id"))).first()[0] + 1
        hook = (
            hook_id,
            name,
            list(event_types),
            description,
            status,
            {"job_id": job_id},
            datetime.now(UTC),
        )
        self._hooks.append(
            create_local_df(self.spark, [hook], TABLE_SCHEMAS["registry_hooks"])
        )
        return hook_id

    def _read(self, table: VersionedTable, schema_name: str) -> DataFrame:
        return (
            table.read()
            if table.exists()
            else create_local_df(self.spark, [], TABLE_SCHEMAS[schema_name])
        )

    def _require(self, name: str, version: str | None = None) -> Row:
        if creation_event := self._live_creation(name, version):
            return creation_event
        raise RegistryError(
            f"{name} has no version {version}"
            if version
            else f"{name} is not registered"
        )

    def _live_creation(self, name: str, version: str | None) -> Row | None:
        """Return the latest creation event unless a deletion follows it. This checks existence without a replay."""
        if version is None:
            event_filter = feed.is_event_type(feed.CREATED)
        else:
            event_filter = feed.is_event_type(feed.CREATED, feed.VERSION_DELETED) & (
                col("model_version") == str(version)
            )
        lifecycle_events = self.events(name).filter(
            event_filter | feed.is_event_type(feed.MODEL_DELETED)
        )
        latest_event = lifecycle_events.orderBy(
            *feed.EVENT_ORDER_COLUMNS, ascending=False
        ).first()
        return (
            latest_event
            if latest_event and latest_event.event_type == feed.CREATED
            else None
        )

    def _record(self, event_type: str, name: str, **event_fields: str | bool) -> None:
        event = {
            "sequence": 1,
            "event_type": event_type,
            "model_name": name,
            **event_fields,
        }
        self._append(
            self.spark.range(1, numPartitions=1).withColumns(
                {k: lit(v) for k, v in event.items()}
            ),
            1,
        )

    def _head(self) -> _HighWaterMark:
        latest = self._events.latest()
        return (
            _HighWaterMark(**{name: int(value) for name, value in latest.tags.items()})
            if latest
            else _HighWaterMark(0, 0)
        )

    def _append(self, events: DataFrame, n_events: int) -> None:
        """Append events in ``sequence`` order, assigning IDs and timestamps that sort after all existing events."""
        head = self._head()
        new_head = _HighWaterMark(
            head.event_id + n_events, max(head.micros, time.time_ns() // 1_000)
        )
        exprs: dict[str, Column] = {name: col(name) for name in events.columns} | {
            "event_id": col("sequence").cast("long") + head.event_id,
            "event_ts": timestamp_micros(lit(new_head.micros)),
        }
        schema = StructType.fromDDL(TABLE_SCHEMAS["registry_events"])
        columns = (
            exprs.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
            for field in schema
        )
        self._events.append(events.select(*columns), tags=new_head.as_tags())


def find_version(events: DataFrame, name: str, selector: str) -> Row | None:
    """Return the model's highest live version matching a number, a stage or ``latest``, or None if none match."""
    versions_df = feed.get_live_versions(events.filter(col("model_name") == name))
    if selector != LATEST:
        versions_df = versions_df.filter(
            col("model_version" if str(selector).isdigit() else "stage")
            == str(selector)
        )
    return versions_df.orderBy(version_order(col("model_version")).desc()).first()
