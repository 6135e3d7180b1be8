"""Resumable end-to-end pipeline from CSV files to persisted scores.

Every stage is idempotent: it ends in one atomic commit and is skipped if that commit already exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from riskflow.models.training import Trainer
from riskflow.operators.encoding import Codebook
from riskflow.operators.lookups import FeatureLookup
from riskflow.operators.registry import PRODUCTION
from riskflow.operators.splits import SPLIT, TRAIN_TEST, split_at_random
from riskflow.plans.deployment import log_logistic_model
from riskflow.plans.ingestion import write_csv_feed
from riskflow.plans.loans import usable
from riskflow.schemas import FEATURES, KEY, LABEL, LOAN_TYPES, SEED, TEXT_FEATURES
from riskflow.sources.csv_files import read_lines
from riskflow.sources.versioned import WriteStep
from riskflow.stores.loading import load_lines, publish_features
from riskflow.stores.workspace import Workspace

RAW_TABLE = "delivered_loans"
FEATURE_TABLE = "delivered_features"
SPLIT_TABLE = "delivered_split"
SCORES_TABLE = "delivered_scores"
MODEL = "delivered-risk-lr"

_IDEMPOTENT_STEP = WriteStep("end_to_end", 0)


def score_csv_files(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load the CSV files in ``input_dir``, publish features, train, promote and score, writing to ``output_dir``."""
    workspace = Workspace(spark, output_dir)
    scores = workspace.table(SCORES_TABLE)
    if not scores.exists():
        _load(workspace, input_dir)
        _publish(workspace)
        _split(workspace)
        run_id = _train(workspace)
        version = _promote(workspace, run_id)
        scores.create(_score(workspace, version))
    return scores.read()


def csv_to_scores_end_to_end(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the CSV feed: load, publish, train, register, promote and score."""
    workspace = Workspace(spark, work_dir)
    input_dir = (
        ""
        if workspace.table(RAW_TABLE).exists()
        else write_csv_feed(workspace, data_dir)
    )
    return score_csv_files(spark, input_dir, workspace.root)


def _load(workspace: Workspace, input_dir: str) -> None:
    if not (table := workspace.table(RAW_TABLE)).exists():
        lines = read_lines(workspace.spark, input_dir, list(LOAN_TYPES))
        load_lines(
            lines, LOAN_TYPES, table, workspace.quarantine(RAW_TABLE), _IDEMPOTENT_STEP
        )


def _publish(workspace: Workspace) -> None:
    if not workspace.features.has_table(FEATURE_TABLE):
        raw = workspace.table(RAW_TABLE)
        description = "Features and label of each delivered loan"
        loans = raw.read().drop("file_name")
        publish_features(
            workspace,
            FEATURE_TABLE,
            loans,
            [KEY],
            [*FEATURES, LABEL],
            description,
            [raw.path],
            _IDEMPOTENT_STEP,
        )


def _split(workspace: Workspace) -> None:
    if not (table := workspace.table(SPLIT_TABLE)).exists():
        table.create(
            split_at_random(
                usable(workspace.features.read_table(FEATURE_TABLE)), TRAIN_TEST, SEED
            )
        )


def _train(workspace: Workspace) -> str:
    if finished_run := workspace.runs.last_finished(MODEL):
        return finished_run.run_id
    codebook = Codebook.fit(workspace.features.read_table(FEATURE_TABLE), TEXT_FEATURES)
    lookups = [FeatureLookup(FEATURE_TABLE, KEY, FEATURES)]
    with workspace.runs.start_run("end_to_end", MODEL) as run:
        log_logistic_model(
            run,
            Trainer(
                workspace.table(SPLIT_TABLE).read(), FEATURES, LABEL, codebook, lookups
            ),
        )
    return run.run_id


def _promote(workspace: Workspace, run_id: str) -> str:
    registry = workspace.registry
    version = registry.register(MODEL, f"runs:/{run_id}/model")
    if (
        registry.events(MODEL)
        .filter((col("model_version") == version) & (col("to_stage") == PRODUCTION))
        .isEmpty()
    ):
        registry.transition(MODEL, version, PRODUCTION, archive_existing=True)
    return version


def _score(workspace: Workspace, version: str) -> DataFrame:
    labelled_keys = workspace.features.read_table(FEATURE_TABLE).select(KEY, LABEL)
    scored = workspace.score_by_key(f"models:/{MODEL}/{PRODUCTION}", labelled_keys)
    return scored.join(
        workspace.table(SPLIT_TABLE).read().select(KEY, SPLIT), KEY, "left"
    ).select(
        KEY,
        LABEL,
        lit(version).alias("model_version"),
        coalesce(SPLIT, lit("unused")).alias(SPLIT),
        "probability",
        "prediction",
    )
