"""Experiment tracking: one table row and one artifact directory per completed run."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc

from riskflow.functions.model_uris import RUNS_SCHEME
from riskflow.models.packaged import PackagedModel
from riskflow.operators.runs import FAILED, FINISHED, KILLED, upsert_metrics
from riskflow.schemas import TABLE_SCHEMAS
from riskflow.session import cached
from riskflow.sources.csv_files import write_report
from riskflow.sources.documents import exists, write_document
from riskflow.sources.json_files import write_records
from riskflow.sources.tables import create_local_df
from riskflow.sources.versioned import WriteStep, VersionedTable
from riskflow.stores.ledger import filter_new_rows

_SCHEMA = TABLE_SCHEMAS["experiment_runs"]


@dataclass
class Run:
    """An active run. Artifacts are written immediately; the run log row is written when the run ends."""

    spark: SparkSession
    run_id: str
    experiment_id: str
    parent_run_id: str | None
    run_name: str
    artifact_uri: str
    start_time: datetime = field(default_factory=lambda: datetime.now(UTC))
    params: dict[str, str] = field(default_factory=dict)
    metrics: dict[str, float | None] = field(default_factory=dict)
    artifacts: list[str] = field(default_factory=list)
    registered_model_name: str | None = None
    registered_source: str | None = None
    registered_version: str | None = None

    def log_params(self, **params: Any) -> None:
        """Log parameters as strings."""
        self.params |= {name: str(value) for name, value in params.items()}

    def log_metrics(self, **metrics: float | None) -> None:
        """Log metrics; None marks an undefined metric."""
        self.metrics |= {
            name: None if value is None else float(value)
            for name, value in metrics.items()
        }

    def log_model(
        self,
        model: PackagedModel,
        input_example: Sequence[dict[str, Any]] = (),
        path: str = "model",
        registered_model_name: str | None = None,
    ) -> str:
        """Save a model, log its config as parameters, and return its model URI.

        If ``registered_model_name`` is given, the model is registered as a new version when the run finishes, and
        ``registered_version`` is set to that version. Failed runs do not register a model.
        """
        artifact_names = model.save(
            self.spark, f"{self.artifact_uri}/{path}", input_example
        )
        self.artifacts += [f"{path}/{name}" for name in artifact_names]
        self.log_params(**model.config)
        uri = f"{RUNS_SCHEME}{self.run_id}/{path}"
        if registered_model_name:
            self.registered_model_name, self.registered_source = (
                registered_model_name,
                uri,
            )
        return uri

    def log_table(self, df: DataFrame, path: str, order: Sequence[str]) -> str:
        """Save a DataFrame as a sorted CSV artifact and return its URI."""
        write_report(df, f"{self.artifact_uri}/{path}", order)
        self.artifacts.append(path)
        return f"{self.artifact_uri}/{path}"

    def log_records(self, df: DataFrame, path: str) -> str:
        """Save a DataFrame as a JSON records artifact and return its URI."""
        write_records(df, f"{self.artifact_uri}/{path}")
        self.artifacts.append(path)
        return f"{self.artifact_uri}/{path}"

    def log_document(self, value: Mapping[str, Any], path: str) -> str:
        """Save a small mapping as a JSON artifact and return its URI."""
        write_document(self.spark, f"{self.artifact_uri}/{path}", value)
        self.artifacts.append(path)
        return f"{self.artifact_uri}/{path}"

    def closed(self, status: str) -> DataFrame:
        """Build this run's log row with the given status and the current time as its end time."""
        id_fields = (self.run_id, self.experiment_id, self.parent_run_id, self.run_name)
        data = (
            self.params,
            self.metrics,
            self.artifacts,
            self.artifact_uri,
            self.registered_model_name,
        )
        return create_local_df(
            self.spark,
            [(*id_fields, status, self.start_time, datetime.now(UTC), *data)],
            _SCHEMA,
        )


class RunLog:
    """A store for the runs under ``root``. Supports concurrent logging from multiple threads.

    ``register`` takes a model name and URI and returns the new version. If omitted, registration is left pending.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        register: Callable[[str, str], str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.table = VersionedTable(spark, f"{root}/log")
        self._register = register

    @staticmethod
    def new_experiment_id(name: str) -> str:
        """Generate a unique experiment ID prefixed with ``name``."""
        return f"{name}-{uuid.uuid4().hex}"

    @contextmanager
    def start_run(
        self, run_name: str, experiment_id: str = "default", parent: Run | None = None
    ) -> Iterator[Run]:
        """Start a run, in its parent's experiment if it has one. Failed and interrupted runs are also logged."""
        run_id = uuid.uuid4().hex
        experiment_id, parent_id = (
            (parent.experiment_id, parent.run_id) if parent else (experiment_id, None)
        )
        run = Run(
            self.spark,
            run_id,
            experiment_id,
            parent_id,
            run_name,
            f"{self.root}/artifacts/{run_id}",
        )
        try:
            yield run
        except (Exception, KeyboardInterrupt) as error:
            self.table.append(
                run.closed(KILLED if isinstance(error, KeyboardInterrupt) else FAILED)
            )
            raise
        self.table.append(run.closed(FINISHED))
        if run.registered_source and self._register:
            run.registered_version = self._register(
                run.registered_model_name, run.registered_source
            )

    def append(self, runs: DataFrame, step: WriteStep | None = None) -> None:
        """Append runs in bulk, deduplicating by ``run_id`` and skipping runs that are already logged."""
        with cached(runs.dropDuplicates(["run_id"])) as unique_runs:
            self.table.append(
                _cluster_by_experiment(
                    filter_new_rows(self.table, unique_runs, ["run_id"])
                ),
                step=step,
            )

    def set_metrics(self, updates: DataFrame) -> None:
        """Upsert the ``metrics`` entries from ``updates`` by ``run_id``."""
        self.table.overwrite(
            _cluster_by_experiment(upsert_metrics(self.read(), updates))
        )

    def read(self, experiment_id: str | None = None) -> DataFrame:
        """Return all runs, optionally filtered to one experiment."""
        runs = (
            self.table.read()
            if self.table.exists()
            else create_local_df(self.spark, [], _SCHEMA)
        )
        return (
            runs
            if experiment_id is None
            else runs.filter(col("experiment_id") == experiment_id)
        )

    def get_run(self, run_id: str) -> Row:
        """Return a run with its parameters, metrics and artifacts."""
        if run := self.read().filter(col("run_id") == run_id).first():
            return run
        raise LookupError(f"no run {run_id} is logged in {self.root}")

    def last_finished(self, experiment_id: str) -> Row | None:
        """Return the experiment's latest finished run, or None. Used to resume an interrupted job."""
        return (
            self.read(experiment_id)
            .filter(col("status") == FINISHED)
            .orderBy(desc("end_time"))
            .first()
        )

    def artifact_uri(self, run_id: str) -> str:
        """Return a run's artifact URI. Runs started in this log resolve without a table scan, even while active."""
        default_uri = f"{self.root}/artifacts/{run_id}"
        return (
            default_uri
            if exists(self.spark, default_uri)
            else self.get_run(run_id).artifact_uri
        )


def _cluster_by_experiment(runs: DataFrame) -> DataFrame:
    """Cluster rows by experiment for data skipping on Parquet statistics; skewed partitions are split."""
    return runs.hint("rebalance", "experiment_id").sortWithinPartitions("experiment_id")
