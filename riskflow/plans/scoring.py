"""Jobs for scoring, comparing and explaining the saved models in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, every, isnotnull, lit

from riskflow.models.forest import (
    feature_importances,
    saved_forest,
    score_saved_forests,
)
from riskflow.models.linear import (
    LinearModel,
    load_linear_model,
    iter_linear_models,
    score_if_present,
)
from riskflow.models.linear_reports import (
    compare_models,
    explain_rows,
    rank_feature_importance,
)
from riskflow.models.shapley import explain_forest
from riskflow.operators.columns import is_complete
from riskflow.operators.metrics import is_binary
from riskflow.operators.registry import PRODUCTION
from riskflow.operators.skew import repartition_if_small
from riskflow.plans.feature_tables import LOAN_FEATURES, publish_loans
from riskflow.plans.loans import RISK_MODEL, read_cleaned_loans
from riskflow.schemas import FEATURES, KEY, LABEL
from riskflow.sources.csv_files import read_report, write_report
from riskflow.sources.tables import read_table, create_local_df
from riskflow.stores.model_registry import find_version
from riskflow.stores.workspace import Workspace

LINEAR_URI = f"models:/{RISK_MODEL}/1"
FOREST_URI = "models:/default-risk-rf/1"
N_BACKGROUND_ROWS = 5


def score_linear_batch(
    spark: SparkSession, data_dir: str, model_uri: str = LINEAR_URI
) -> DataFrame:
    """Score every loan with one saved linear model."""
    scored = score_if_present(
        _load_linear_model(spark, data_dir, model_uri),
        read_cleaned_loans(spark, data_dir),
    )
    return scored.select(KEY, LABEL, "probability", "prediction")


def score_forest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every loan with each saved forest in a single scan."""
    trees = read_table(spark, data_dir, "forest_trees")
    loans = repartition_if_small(read_cleaned_loans(spark, data_dir))
    return score_saved_forests(loans, trees, FEATURES).select(
        "model_uri", KEY, "probability", "prediction"
    )


def score_by_key(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    model_uri: str = LINEAR_URI,
) -> DataFrame:
    """Score the members in the bureau table, looking up their features by key in the loan feature table."""
    workspace = Workspace(spark, work_dir)
    publish_loans(workspace, data_dir, list(FEATURES))
    keys = read_table(spark, data_dir, "bureau_features").select(KEY)
    features = workspace.features.read_table(LOAN_FEATURES).select(
        KEY, lit(True).alias("found"), *FEATURES
    )
    enriched = keys.join(features, KEY, "left").fillna(False, "found")
    return score_if_present(_load_linear_model(spark, data_dir, model_uri), enriched)


def score_production_model(
    spark: SparkSession, data_dir: str, model_name: str = RISK_MODEL
) -> DataFrame:
    """Score every loan with the Production version of a model."""
    version = find_version(
        read_table(spark, data_dir, "registry_events"), model_name, PRODUCTION
    )
    model = version and _load_linear_model(
        spark, data_dir, f"models:/{model_name}/{version.model_version}"
    )
    if not model:
        return create_local_df(
            spark,
            [],
            f"{KEY} bigint, model_version string, probability double, prediction int",
        )
    scored = model.score(read_cleaned_loans(spark, data_dir))
    return scored.select(
        KEY,
        lit(version.model_version).alias("model_version"),
        "probability",
        "prediction",
    )


def compare_model_versions(
    spark: SparkSession, data_dir: str, champion_uri: str = LINEAR_URI
) -> DataFrame:
    """Evaluate every saved linear model version against the labels and the champion's predictions."""
    loans = repartition_if_small(
        read_cleaned_loans(spark, data_dir).filter(is_binary(LABEL))
    )
    models = iter_linear_models(read_table(spark, data_dir, "linear_models"))
    return compare_models(
        loans, LABEL, models, _load_linear_model(spark, data_dir, champion_uri)
    )


def saved_forest_importances(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank the features of each saved forest by impurity-based importance, and write the ranking as CSV."""
    importances = feature_importances(
        read_table(spark, data_dir, "forest_trees"), FEATURES
    )
    path = Workspace(spark, work_dir).new_export("forest_importances")
    write_report(importances, path, ["model_uri", "importance_rank"])
    return read_report(spark, path, importances.schema.toDDL())


def linear_attributions(
    spark: SparkSession, data_dir: str, model_uri: str = LINEAR_URI
) -> DataFrame:
    """Compute feature attributions for each loan's log-odds under a saved linear model."""
    if model := _load_linear_model(spark, data_dir, model_uri):
        return explain_rows(read_cleaned_loans(spark, data_dir), model, KEY)
    return create_local_df(
        spark,
        [],
        f"{KEY} bigint, feature string, attribution double, base_value double",
    )


def forest_attributions(
    spark: SparkSession, data_dir: str, model_uri: str = FOREST_URI
) -> DataFrame:
    """Compute exact Shapley values of a saved forest's predicted probability for each loan with complete features."""
    loans = read_cleaned_loans(spark, data_dir).drop(LABEL)
    forest = saved_forest(
        read_table(spark, data_dir, "forest_trees"), model_uri, FEATURES
    )
    return explain_forest(
        repartition_if_small(loans.filter(is_complete(loans, FEATURES))),
        _select_background_rows(loans),
        forest,
    )


def attribution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of each saved linear model by their mean absolute attribution over all loans."""
    models = iter_linear_models(read_table(spark, data_dir, "linear_models"))
    return rank_feature_importance(
        repartition_if_small(read_cleaned_loans(spark, data_dir).select(*FEATURES)),
        models,
    )


def _load_linear_model(
    spark: SparkSession, data_dir: str, uri: str
) -> LinearModel | None:
    return load_linear_model(read_table(spark, data_dir, "linear_models"), uri)


def _select_background_rows(loans: DataFrame) -> DataFrame:
    """Select a deterministic background dataset: the complete loans with the lowest non-duplicated member IDs."""
    is_unique_and_complete = (count("*") == 1) & every(is_complete(loans, FEATURES))
    members = (
        loans.filter(isnotnull(KEY))
        .groupBy(KEY)
        .agg(is_unique_and_complete.alias("is_sound"))
        .filter("is_sound")
    )
    lowest_ids = [row[KEY] for row in members.orderBy(KEY).take(N_BACKGROUND_ROWS)]
    return loans.filter(col(KEY).isin(lowest_ids))
