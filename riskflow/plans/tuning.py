"""Jobs that plan and analyse the hyperparameter searches in the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskflow.operators.search import (
    FOREST_SPACE,
    best_trials,
    draw_settings,
    propose_settings,
    setting_effects,
)
from riskflow.plans.experiments import N_TRIALS, PARALLEL_TRIALS
from riskflow.schemas import SEED
from riskflow.sources.tables import read_table


def search_space_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample eight forest hyperparameter configurations per experiment from the quantised uniform search space."""
    experiments = (
        read_table(spark, data_dir, "experiment_runs")
        .select("experiment_id")
        .distinct()
    )
    return draw_settings(experiments, FOREST_SPACE, N_TRIALS, SEED)


def best_trial_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-loss trial in each logged search, with its hyperparameters parsed as integers."""
    return best_trials(
        read_table(spark, data_dir, "experiment_runs"), list(FOREST_SPACE)
    )


def parameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the gap to each search's best loss by hyperparameter value, across all logged searches."""
    return setting_effects(
        read_table(spark, data_dir, "experiment_runs"), list(FOREST_SPACE)
    )


def guided_search_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the next two hyperparameter configurations for each logged search, near its low-loss trials."""
    return propose_settings(
        read_table(spark, data_dir, "experiment_runs"),
        FOREST_SPACE,
        PARALLEL_TRIALS,
        SEED,
    )
