"""Model registry automation jobs: hook-triggered retraining and champion/challenger promotion to Production."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, forall, isnotnull, lit

from riskflow.functions.model_uris import model_uri, extract_run_id
from riskflow.models.linear import LinearModel, iter_linear_models
from riskflow.operators import registry as feed
from riskflow.operators.columns import with_column_no_inline
from riskflow.operators.metrics import is_binary
from riskflow.operators.runs import coalesce_metrics
from riskflow.plans.deployment import log_logistic_model
from riskflow.plans.loans import RISK_MODEL, read_cleaned_loans, build_loan_trainer
from riskflow.plans.preparation import store_transformed
from riskflow.schemas import FEATURES, LABEL
from riskflow.session import materialize
from riskflow.sources.tables import (
    read_table,
    create_local_df,
    stream_table,
    table_path,
)
from riskflow.sources.versioned import WriteStep
from riskflow.stores.workspace import Workspace
from riskflow.streaming.registry import fire_triggers, trigger_run_id

HOOKED_MODEL = "hooked-risk-lr"
TRAINING_JOB = "train-logistic"
TRIGGERS_TABLE = "hook_triggers"


def hook_create_and_fire(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Register a model, add a retraining hook on its stage transitions, and trigger the hook exactly once.

    State is persisted after each step, so an interrupted job resumes from the first incomplete step.
    """
    workspace = Workspace(spark, work_dir)
    registry = workspace.registry
    state_table = workspace.table("hook_steps")
    train = partial(
        _train_once,
        workspace,
        store_transformed(workspace, read_cleaned_loans(spark, data_dir)),
    )
    dispatch_events = partial(_dispatch_events, workspace, {TRAINING_JOB: train})

    def transition_once(stage: str) -> None:
        if registry.events(HOOKED_MODEL).filter(col("to_stage") == stage).isEmpty():
            registry.transition(HOOKED_MODEL, "1", stage)

    def ensure_hook() -> None:
        if registry.hooks().filter(col("model_name") == HOOKED_MODEL).isEmpty():
            registry.create_hook(
                HOOKED_MODEL,
                TRAINING_JOB,
                description="Retrain whenever a stage changes",
            )

    def promote() -> None:
        transition_once(feed.PRODUCTION)
        dispatch_events()

    actions = (
        partial(train, "first"),
        partial(transition_once, feed.STAGING),
        ensure_hook,
        promote,
        dispatch_events,
    )
    for step_no, action in enumerate(actions, start=1):
        if not state_table.has_applied(step := WriteStep("steps", step_no)):
            action()
            state_table.append(_read_registry_state(workspace, step_no), step=step)

    counts = (
        coalesce_metrics(name).cast("long").alias(name)
        for name in ("n_rows", "n_test", "n_correct")
    )
    runs = workspace.runs.read().select(
        "run_id", *counts, coalesce_metrics("acc_score").alias("acc_score")
    )
    return (
        state_table.read()
        .join(runs, "run_id")
        .select("step_no", "model_version", "stage", "n_triggers", *runs.columns)
    )


def evaluate_and_promote(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    model_name: str = RISK_MODEL,
) -> DataFrame:
    """Evaluate a model's Staging and Production versions on the same loans, and promote the most accurate.

    Any other Production versions are archived.
    """
    registry = Workspace(spark, work_dir).registry
    events = read_table(spark, data_dir, "registry_events").filter(
        col("model_name") == model_name
    )
    registry.import_history(events)
    versions_before = materialize(feed.get_live_versions(events))
    eligible = versions_before.filter(col("stage").isin(feed.STAGING, feed.PRODUCTION))
    eligible = eligible.select(
        model_uri(col("model_name"), col("model_version")).alias("model_uri")
    )
    models = iter_linear_models(
        read_table(spark, data_dir, "linear_models").join(
            eligible, "model_uri", "left_semi"
        )
    )
    candidates = {
        uri.removeprefix(f"models:/{model_name}/"): model for uri, model in models
    }
    n_rows, n_correct = _count_correct_predictions(
        read_cleaned_loans(spark, data_dir).filter(is_binary(LABEL)), candidates
    )

    if n_rows:
        best_version = max(
            n_correct, key=lambda version: (n_correct[version], len(version), version)
        )
        prod_versions = feed.get_live_versions(registry.events(model_name)).filter(
            col("stage") == feed.PRODUCTION
        )
        if [row.model_version for row in prod_versions.take(2)] != [best_version]:
            registry.transition(
                model_name, best_version, feed.PRODUCTION, archive_existing=True
            )

    results = [(version, n_rows, correct) for version, correct in n_correct.items()]
    versions_after = feed.get_live_versions(registry.events(model_name)).selectExpr(
        "model_version", "stage AS stage_after"
    )
    return (
        versions_before.selectExpr("model_version", "stage AS stage_before")
        .join(
            create_local_df(
                spark, results, "model_version string, n_rows long, n_correct long"
            ),
            "model_version",
            "left",
        )
        .join(versions_after, "model_version")
    )


def _count_correct_predictions(
    loans: DataFrame, models: Mapping[str, LinearModel]
) -> tuple[int, dict[str, int]]:
    """Count the rows that all ``models`` can score and each model's correct predictions on them, in a single scan."""
    if not models:
        return 0, {}
    feature_columns = {name: col(name) for name in FEATURES}
    correct_flags = array(
        *(model.predict(feature_columns) == col(LABEL) for model in models.values())
    )
    scored = with_column_no_inline(loans, "right", correct_flags).filter(
        forall("right", isnotnull)
    )
    n_rows, *n_correct = scored.agg(
        count("*"), *(count_if(col("right")[i]) for i in range(len(models)))
    ).first()
    return n_rows, dict(zip(models, n_correct))


def _train_once(workspace: Workspace, table_name: str, occasion: str) -> None:
    """Train on the named table and register the model, using ``occasion`` as the idempotency key."""
    experiment_id = f"{HOOKED_MODEL}-{occasion}"
    if workspace.runs.last_finished(experiment_id):
        workspace.registry.register_pending(workspace.runs.read(experiment_id))
        return
    trainer = build_loan_trainer(workspace.spark.table(table_name))
    with workspace.runs.start_run(TRAINING_JOB, experiment_id) as run:
        run.log_metrics(n_rows=trainer.rows.count())
        log_logistic_model(run, trainer, register_as=HOOKED_MODEL)


def _dispatch_events(
    workspace: Workspace, jobs: Mapping[str, Callable[[str], None]]
) -> None:
    """Send all of the model's events to the registry hooks, redelivering earlier ones, and start each triggered job."""

    def start_jobs(triggers: DataFrame) -> None:
        for job_id, trigger_id in (
            triggers.orderBy("event_id")
            .select("job_id", trigger_run_id())
            .toLocalIterator()
        ):
            jobs[job_id](trigger_id)

    registry = workspace.registry
    outbox = f"{workspace.root}/outbox"
    registry.events(HOOKED_MODEL).write.mode("append").parquet(
        table_path(outbox, "registry_events")
    )
    events = stream_table(workspace.spark, outbox, "registry_events")
    triggers = workspace.table(TRIGGERS_TABLE)
    fire_triggers(
        events,
        registry.hooks(),
        triggers,
        workspace.checkpoint("hooks"),
        act=start_jobs,
    ).awaitTermination()


def _read_registry_state(workspace: Workspace, step_no: int) -> DataFrame:
    latest_commit = workspace.table(TRIGGERS_TABLE).latest()
    return feed.get_live_versions(workspace.registry.events(HOOKED_MODEL)).select(
        lit(step_no).alias("step_no"),
        "model_version",
        "stage",
        lit(latest_commit.row_count if latest_commit else 0)
        .cast("long")
        .alias("n_triggers"),
        extract_run_id(col("source_uri")).alias("run_id"),
    )
