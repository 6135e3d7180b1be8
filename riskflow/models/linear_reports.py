"""Feature attribution and comparison of linear models over whole tables.

Models are batched to share a scan. Each batch is embedded as one array literal, so a single short
expression evaluates all its models, and results are partially aggregated per model before the shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from riskflow.functions.literals import constant_array, array_index_of
from riskflow.functions.numeric import finite_or_null
from riskflow.models.linear import LinearModel, score_if_present
from riskflow.operators.columns import with_column_no_inline
from riskflow.operators.metrics import outcome_counts, with_binary_rates
from riskflow.schemas import to_ddl
from riskflow.sources.tables import create_local_df

MODELS_PER_SCAN = 64

NamedModels = Iterable[tuple[str, LinearModel]]


def explain_rows(
    df: DataFrame, model: LinearModel, *passthrough_columns: str
) -> DataFrame:
    """Return ``weight * (value - mean)`` per scorable row and feature, with means taken over those rows.

    These are a linear model's exact Shapley values; together with ``base_value`` they sum to the log-odds.
    """
    model.signature.check(df)
    weights = {term.feature: term.weight for term in model.inputs}
    encoded_df = _drop_incomplete_rows(
        df.withColumns({t.feature: t.value(col(t.feature)) for t in model.inputs}),
        list(weights),
    )
    means = encoded_df.agg(
        *(zeroifnull(avg(name)).alias(name) for name in weights)
    ).first()
    base_value = model.intercept + sum(
        weight * means[name] for name, weight in weights.items()
    )
    return (
        encoded_df.withColumns(
            {
                name: weight * (col(name) - means[name])
                for name, weight in weights.items()
            }
        )
        .unpivot(list(passthrough_columns), list(weights), "feature", "attribution")
        .withColumn("base_value", lit(base_value))
    )


def rank_feature_importance(df: DataFrame, models: NamedModels) -> DataFrame:
    """Rank each model's features by mean absolute attribution over the rows it can score."""

    def compute_importance(batch: Mapping[str, LinearModel]) -> DataFrame:
        features = list(_merge_vocabularies(batch))
        encoded_df = _drop_incomplete_rows(
            _encode_features_per_model(df, batch), features
        )
        means_df = encoded_df.groupBy("model_uri").agg(
            *(avg(name).alias(f"_mean_{name}") for name in features)
        )
        importances = (
            avg(F.abs(col(f"_weight_{n}") * (col(n) - col(f"_mean_{n}")))).alias(n)
            for n in features
        )
        # One row per model in the batch, so the broadcast is bounded by MODELS_PER_SCAN.
        return (
            encoded_df.join(broadcast(means_df), "model_uri")
            .groupBy("model_uri")
            .agg(count("*").alias("n_rows"), *importances)
            .unpivot(
                ["model_uri", "n_rows"], features, "feature", "mean_abs_attribution"
            )
            .filter(isnotnull("mean_abs_attribution"))
        )

    schema = (
        "model_uri string, feature string, n_rows bigint, mean_abs_attribution double"
    )
    window = Window.partitionBy("model_uri").orderBy(
        desc("mean_abs_attribution"), "feature"
    )
    return _report_in_batches(df, models, compute_importance, schema).withColumn(
        "feature_rank", row_number().over(window)
    )


def compare_models(
    df: DataFrame, label: str, models: NamedModels, champion: LinearModel | None
) -> DataFrame:
    """Return each model's accuracy and F1 on ``df``, and how many predictions differ from ``champion``."""
    scored_df = score_if_present(champion, df).withColumnRenamed(
        "prediction", "_champion"
    )

    def count_outcomes(batch: Mapping[str, LinearModel]) -> DataFrame:
        terms = (
            zeroifnull(f"_weight_{name}") * col(name)
            for name in _merge_vocabularies(batch)
        )
        counts_df = (
            _encode_features_per_model(scored_df, batch)
            .withColumn("prediction", (sum(terms, col("_intercept")) > 0).cast("int"))
            .groupBy("model_uri")
            .agg(
                *outcome_counts(label),
                count_if(isnull("prediction")).alias("n_skipped"),
                count_if(col("prediction") != col("_champion")).alias("n_flipped"),
            )
        )
        model_uris_df = create_local_df(
            df.sparkSession, [(uri,) for uri in batch], "model_uri string"
        )
        return model_uris_df.join(counts_df, "model_uri", "left").fillna(0)

    schema = "model_uri string, tp bigint, fp bigint, fn bigint, tn bigint, n_skipped bigint, n_flipped bigint"
    return with_binary_rates(
        _report_in_batches(df, models, count_outcomes, schema)
    ).select(
        "model_uri",
        col("n_rows").alias("n_scored"),
        "n_skipped",
        "accuracy",
        "f1_score",
        "n_flipped",
    )


def _report_in_batches(
    df: DataFrame,
    models: NamedModels,
    report_fn: Callable[[Mapping[str, LinearModel]], DataFrame],
    schema: str,
) -> DataFrame:
    reports = (
        report_fn(dict(batch)) for batch in itertools.batched(models, MODELS_PER_SCAN)
    )
    return reduce(
        DataFrame.unionByName, reports, create_local_df(df.sparkSession, [], schema)
    )


def _encode_features_per_model(
    df: DataFrame, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Explode each row into one row per ``model_uri``, with its features encoded for that model.

    Invalid or unseen values become null, and features that the model does not use become 0. Each category is
    looked up once in the merged vocabulary of all the models; each model maps that index to its own code.
    """
    for model in models.values():
        model.signature.check(df)
    vocabularies = _merge_vocabularies(models)
    categories = {
        name: vocabulary
        for name, vocabulary in vocabularies.items()
        if vocabulary is not None
    }
    fields = (
        {"model_uri": "string", "_intercept": "double"}
        | {f"_weight_{name}": "double" for name in vocabularies}
        | {f"_codes_{name}": "array<double>" for name in categories}
    )
    entries = constant_array(
        [_entry(uri, model, categories) for uri, model in models.items()],
        f"struct<{to_ddl(fields)}>",
    )

    def encode_shared(name: str) -> Column:
        raw = col(name)
        return (
            array_index_of(constant_array(categories[name], "string"), raw)
            if name in categories
            else finite_or_null(raw)
        )

    def encode_for_model(name: str) -> Column:
        encoded = get(f"_codes_{name}", name) if name in categories else col(name)
        return when(isnull(f"_weight_{name}"), 0.0).otherwise(encoded)

    return (
        df.withColumns({name: encode_shared(name) for name in vocabularies})
        .select("*", inline(entries))
        .withColumns({name: encode_for_model(name) for name in vocabularies})
    )


def _merge_vocabularies(
    models: Mapping[str, LinearModel],
) -> dict[str, list[str] | None]:
    """Map each feature used by any model to the union of its categories, or to None if it is numeric."""
    merged: dict[str, list[str] | None] = {}
    for term in (term for model in models.values() for term in model.inputs):
        existing = merged.get(term.feature) or []
        merged[term.feature] = (
            None
            if term.categories is None
            else list(dict.fromkeys(existing + term.categories))
        )
    return merged


def _entry(
    uri: str, model: LinearModel, vocabularies: Mapping[str, list[str]]
) -> dict[str, Any]:
    entry = {"model_uri": uri, "_intercept": model.intercept}
    for term in model.inputs:
        entry[f"_weight_{term.feature}"] = term.weight
        if term.categories is not None:
            codes = {category: code for code, category in enumerate(term.categories)}
            entry[f"_codes_{term.feature}"] = [
                codes.get(category) for category in vocabularies[term.feature]
            ]
    return entry


def _drop_incomplete_rows(df: DataFrame, features: list[str]) -> DataFrame:
    packed_df = with_column_no_inline(df, "_values", struct(*features)).drop(*features)
    return packed_df.select("*", "_values.*").dropna(subset=features)
