"""Streaming ingestion of CSV lines, feature updates and completed runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskflow.operators.keys import get_null_key_rows, has_null_key
from riskflow.session import cached
from riskflow.sources.versioned import WriteStep, VersionedTable
from riskflow.stores.feature_store import FeatureStore
from riskflow.stores.loading import load_lines
from riskflow.stores.run_log import RunLog
from riskflow.streaming.batches import for_each_batch


def ingest_csv_lines(
    lines: DataFrame,
    column_types: Mapping[str, str],
    table: VersionedTable,
    quarantine: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse CSV lines using ``column_types``, append valid rows to ``table`` and quarantine the rest."""
    return for_each_batch(
        lines,
        lambda batch, step: load_lines(batch, column_types, table, quarantine, step),
        checkpoint,
        interval,
    )


def upsert_features(
    updates: DataFrame,
    store: FeatureStore,
    table_name: str,
    quarantine: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest features for each key. The table is the only state, so there is no late-data cutoff."""
    primary_keys = store.get_table(table_name).primary_keys

    def upsert_batch(batch: DataFrame, step: WriteStep) -> None:
        with cached(batch):
            quarantine.append(get_null_key_rows(batch, primary_keys), step=step)
            store.upsert(
                table_name, batch.filter(~has_null_key(primary_keys)), step=step
            )

    return for_each_batch(updates, upsert_batch, checkpoint, interval)


def log_closed_runs(
    runs: DataFrame, run_log: RunLog, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append runs with a non-null end time to ``run_log``, skipping those already logged."""
    return for_each_batch(
        runs.dropna(subset="end_time"), run_log.append, checkpoint, interval
    )
