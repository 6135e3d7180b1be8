"""A root directory for a team's tables, feature store, run log and model registry."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskflow.functions.model_uris import MODELS_SCHEME, RUNS_SCHEME
from riskflow.models.packaged import PackagedModel
from riskflow.session import new_shared_path
from riskflow.sources.versioned import VersionedTable
from riskflow.stores.feature_store import FeatureStore
from riskflow.stores.model_registry import ModelRegistry
from riskflow.stores.run_log import RunLog


class Workspace:
    """Entry point to the stores under ``root``, which defaults to a new path in the session's shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_shared_path(spark, "workspace")
        )
        self.features = FeatureStore(spark, f"{self.root}/features")
        self.registry = ModelRegistry(spark, f"{self.root}/registry")
        self.runs = RunLog(spark, f"{self.root}/runs", self.registry.register)

    def table(
        self, name: str, merge_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> VersionedTable:
        """Return the named versioned table, which need not exist yet."""
        return VersionedTable(self.spark, f"{self.root}/tables/{name}", merge_fn)

    def quarantine(self, name: str) -> VersionedTable:
        """Return the quarantine table for rows rejected during ingestion into ``name``."""
        return VersionedTable(self.spark, f"{self.root}/quarantine/{name}")

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/checkpoints/{name}"

    def new_export(self, name: str) -> str:
        """Return a unique path for exported files, so earlier exports are never overwritten."""
        return f"{self.root}/exports/{name}/{uuid.uuid4().hex}"

    def load_model(self, uri: str) -> PackagedModel:
        """Load a model from ``runs:/RUN_ID/PATH``, or ``models:/NAME/`` followed by a version, stage or ``latest``."""
        if uri.startswith(MODELS_SCHEME):
            name, _, selector = uri.removeprefix(MODELS_SCHEME).rpartition("/")
            uri = self.registry.source_of(name, selector)
        if not uri or not uri.startswith(RUNS_SCHEME):
            raise ValueError(f"{uri!r} is not the address of a logged model")
        run_id, _, path = uri.removeprefix(RUNS_SCHEME).partition("/")
        return PackagedModel.load(
            self.spark, f"{self.runs.artifact_uri(run_id)}/{path}"
        )

    def score_by_key(self, uri: str, keys: DataFrame) -> DataFrame:
        """Join features to ``keys`` using the model's saved lookups, then score. All input keys are preserved."""
        model = self.load_model(uri)
        return model.score(self.features.look_up(keys, model.lookups))
