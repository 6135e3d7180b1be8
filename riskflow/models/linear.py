"""Logistic regression models: fitted with MLlib, stored as plain weights, and scored as one SQL expression."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, lit

from riskflow.functions.literals import constant_array, array_index_of
from riskflow.functions.numeric import finite_or_null, sigmoid
from riskflow.models.signature import Signature

# Every optimiser iteration is a Spark job, so on small data the overhead of one task per core outweighs the gain.
_MIN_ROWS_PER_TASK = 50_000
_MIN_TASKS = 4


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters. The objective is the summed log loss plus ``penalty / 2`` times the sum of squared weights."""

    max_iter: int = 500
    penalty: float = 1.0
    standardize: bool = False
    tolerance: float = 1e-6


@dataclass(frozen=True)
class Term:
    """A feature and its weight. Categorical values are encoded as their zero-based index in ``categories``."""

    feature: str
    data_type: str
    weight: float
    categories: list[str] | None = None

    def value(self, raw: Column) -> Column:
        """Return the encoded feature value, or null for a null, non-finite or unseen value."""
        if self.categories is None:
            return finite_or_null(raw)
        return array_index_of(constant_array(self.categories, "string"), raw).cast(
            "double"
        )


@dataclass(frozen=True)
class LinearModel:
    """An intercept and weighted terms that sum to the log-odds of class 1."""

    intercept: float
    inputs: list[Term]

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> LinearModel:
        """Deserialise a model from a saved document or a row of a model table."""
        return cls(data["intercept"], [Term(**term) for term in data["inputs"]])

    @property
    def signature(self) -> Signature:
        """The input columns that the model requires."""
        return Signature(
            {
                term.feature: term.data_type.replace("integer", "int")
                for term in self.inputs
            }
        )

    def log_odds(self, values: Mapping[str, Column]) -> Column:
        """Return the log-odds for the feature ``values``, or null if any is null, non-finite or unseen."""
        return sum(
            (term.weight * term.value(values[term.feature]) for term in self.inputs),
            lit(self.intercept),
        )

    def predict(self, values: Mapping[str, Column]) -> Column:
        """Return the predicted class for the feature ``values``."""
        return (self.log_odds(values) > 0).cast("int")

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction``; both are null for rows that cannot be scored."""
        self.signature.check(df)
        values = {name: col(name) for name in self.signature.inputs}
        log_odds = col("_log_odds")
        results = {
            "probability": sigmoid(log_odds),
            "prediction": (log_odds > 0).cast("int"),
        }
        return (
            df.withColumn("_log_odds", self.log_odds(values))
            .withColumns(results)
            .drop("_log_odds")
        )


def load_linear_model(models: DataFrame, uri: str) -> LinearModel | None:
    """Load the model with this URI from a table of linear models, or return None if it is not found."""
    row = models.filter(col("model_uri") == uri).first()
    return LinearModel.from_dict(row.asDict(recursive=True)) if row else None


def iter_linear_models(models: DataFrame) -> Iterator[tuple[str, LinearModel]]:
    """Yield ``(uri, model)`` for each row of a model table, fetching one partition at a time."""
    for row in models.toLocalIterator():
        yield row.model_uri, LinearModel.from_dict(row.asDict(recursive=True))


def score_if_present(model: LinearModel | None, df: DataFrame) -> DataFrame:
    """Score ``df`` with ``model``, or add null score columns if there is no model."""
    if model:
        return model.score(df)
    return df.withColumns(
        {"probability": lit(None).cast("double"), "prediction": lit(None).cast("int")}
    )


def class_sizes(df: DataFrame, label: str) -> tuple[int, int]:
    """Return the row counts for label 0 and label 1."""
    return tuple(df.agg(count_if(col(label) == 0), count_if(col(label) == 1)).first())


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    settings: LogisticSettings,
    sizes: tuple[int, int] | None = None,
) -> LinearModel:
    """Fit on complete numeric rows. The intercept is not penalised. Pass precomputed ``class_sizes`` to skip a scan.

    If only one class is present, all weights are zero and the model predicts the smoothed class prior.
    """
    n_negative, n_positive = sizes or class_sizes(df, label)
    n_rows = n_negative + n_positive
    if n_negative and n_positive:
        vector = array_to_vector(
            array(*(col(name).cast("double") for name in features))
        )
        train_df = df.select(vector.alias("features"), col(label).alias("label"))
        estimator = LogisticRegression(
            maxIter=settings.max_iter,
            regParam=settings.penalty / n_rows,
            tol=settings.tolerance,
            standardization=False,
        )
        fitted = estimator.fit(
            train_df.coalesce(max(_MIN_TASKS, n_rows // _MIN_ROWS_PER_TASK))
        )
        intercept, weights = fitted.intercept, fitted.coefficients.toArray().tolist()
    else:
        intercept, weights = math.log((n_positive + 0.5) / (n_negative + 0.5)), [
            0.0
        ] * len(features)
    types = dict(df.dtypes)
    return LinearModel(
        intercept,
        [Term(name, types[name], weight) for name, weight in zip(features, weights)],
    )
