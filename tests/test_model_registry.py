"""Tests for model registry rules, and for event replay against a sequential reference implementation."""

import pytest

from riskflow.operators.hooks import active_subscriptions, build_hook_triggers
from riskflow.operators.registry import (
    ARCHIVED,
    PRODUCTION,
    STAGING,
    get_live_versions,
    summarise_models,
)
from riskflow.plans.registry import register_pending_runs
from riskflow.stores.model_registry import RegistryError
from tests import brute_force
from tests.odd_tables import START, EdgeCaseTableGenerator, to_arrow_table
from tests.support import collect_sorted_rows


@pytest.fixture
def registry(workspace):
    for run_id in ("first", "second"):
        workspace.registry.register("risk", f"runs:/{run_id}/model")
    return workspace.registry


@pytest.mark.parametrize("seed", [2, 3])
def test_event_replay_matches_sequential_reference(spark, any_size, seed):
    events = EdgeCaseTableGenerator(seed).registry_events()
    actual = get_live_versions(
        spark.createDataFrame(to_arrow_table("registry_events", events))
    ).collect()
    assert {
        (row.model_name, row.model_version): row.stage for row in actual
    } == brute_force.replay_registry_stages(events)


def test_versions_are_ordered_numerically(spark, workspace):
    created_event = {
        "event_id": 1,
        "event_ts": START,
        "event_type": "MODEL_VERSION_CREATED",
    }
    history = to_arrow_table(
        "registry_events",
        [created_event | {"model_name": "risk", "model_version": "9"}],
    )
    workspace.registry.import_history(spark.createDataFrame(history))
    assert workspace.registry.register("risk", "runs:/tenth/model") == "10"
    assert workspace.registry.get_version("risk").source_uri == "runs:/tenth/model"


def test_registering_latest_source_is_idempotent(registry):
    assert registry.register("risk", "runs:/second/model") == "2"
    assert registry.register("risk", "runs:/first/model") == "3"


def test_promotion_archives_only_versions_of_same_model_and_stage(registry):
    registry.transition(
        "other", registry.register("other", "runs:/third/model"), PRODUCTION
    )
    registry.transition("risk", "1", PRODUCTION)
    registry.transition("risk", "2", PRODUCTION, archive_existing=True)
    stages = collect_sorted_rows(
        registry.versions().select("model_name", "model_version", "stage")
    )
    assert stages == [
        ("other", "1", PRODUCTION),
        ("risk", "1", ARCHIVED),
        ("risk", "2", PRODUCTION),
    ]


def test_deletion_requires_archiving_and_version_numbers_are_not_reused(registry):
    with pytest.raises(RegistryError, match="archive version 2"):
        registry.delete_version("risk", "2")
    registry.transition("risk", "2", ARCHIVED)
    registry.delete_version("risk", "2")
    with pytest.raises(RegistryError, match="archive version 1"):
        registry.delete_model("risk")
    with pytest.raises(RegistryError, match="no version 2"):
        registry.source_of("risk", "2")
    assert (
        registry.source_of("risk", "1")
        == registry.source_of("risk")
        == "runs:/first/model"
    )
    assert registry.register("risk", "runs:/second/model") == "3"


def test_models_and_versions_keep_latest_description(registry):
    registry.describe_model("risk", "Predicts defaults")
    for description in ("Draft", "Checked"):
        registry.describe_version("risk", "1", description)
    assert collect_sorted_rows(
        registry.versions("risk").select("model_version", "description")
    ) == [("1", "Checked"), ("2", None)]
    assert (
        summarise_models(registry.events()).first().description == "Predicts defaults"
    )


def test_unknown_models_versions_and_stages_are_rejected(registry):
    for name, version, stage in [
        ("Risk", "1", STAGING),
        ("risk", "3", STAGING),
        ("risk", "1", "Live"),
    ]:
        with pytest.raises(RegistryError):
            registry.transition(name, version, stage)
    with pytest.raises(RegistryError):
        registry.get_version("risk", PRODUCTION)
    assert registry.last_event_id() == 2


def test_active_hook_fires_only_on_transitions_after_its_creation(registry):
    registry.transition("risk", "1", STAGING)
    hook_id = registry.create_hook("risk", "retrain")
    registry.create_hook("risk", "paused", status="Disabled")
    registry.transition("risk", "2", PRODUCTION)
    triggers = build_hook_triggers(
        registry.events(), active_subscriptions(registry.hooks())
    )
    assert collect_sorted_rows(
        triggers.select("hook_id", "job_id", "model_version")
    ) == [(hook_id, "retrain", "2")]


def test_pending_runs_are_registered_once(spark, odd_dir, workspace):
    assert register_pending_runs(spark, odd_dir, workspace.root).count() > 0
    assert register_pending_runs(spark, odd_dir, workspace.root).count() == 0
