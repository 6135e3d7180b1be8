"""Training and evaluation of multiple models on a shared train/test split."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count_if, isnull

from riskflow.models.forest import ForestGrower, ForestSettings
from riskflow.models.forest.growth import MAX_BINS
from riskflow.models.linear import LogisticSettings, fit_logistic
from riskflow.models.packaged import PackagedModel
from riskflow.models.signature import Signature
from riskflow.operators.columns import is_complete
from riskflow.operators.encoding import Codebook
from riskflow.operators.lookups import FeatureLookup
from riskflow.operators.metrics import outcome_counts, with_binary_rates
from riskflow.operators.scaling import Scaler
from riskflow.operators.splits import ROW_ID, part


@dataclass(frozen=True, eq=False)
class Trainer:
    """Trains models on raw ``rows`` with a 0/1 label, ``row_id`` and ``split_name``, encoded with ``codebook``.

    Models are fitted on the complete rows of the ``train`` split and packaged to score raw rows. If
    the features came from ``lookups``, the models store these and can score rows that contain only keys.
    Forests choose their split thresholds from the edges of ``max_bins`` bins per feature.
    """

    rows: DataFrame
    features: Sequence[str]
    label: str
    codebook: Codebook
    lookups: Sequence[FeatureLookup] = ()
    max_bins: int = MAX_BINS

    @cached_property
    def train(self) -> DataFrame:
        """The complete rows of the ``train`` split, before encoding."""
        return part(self.rows, "train").filter(is_complete(self.rows, self.features))

    @cached_property
    def grower(self) -> ForestGrower:
        """The grower holding the encoded and binned training rows, shared by all forests."""
        return ForestGrower(
            self.codebook.encode(self.train),
            self.features,
            self.label,
            ROW_ID,
            self.max_bins,
        )

    def fit(self, settings: LogisticSettings | ForestSettings) -> PackagedModel:
        """Fit a logistic regression or a random forest, depending on the type of ``settings``."""
        scaler = None
        if isinstance(settings, ForestSettings):
            predictor = self.grower.grow(settings)
        else:
            encoded_df = self.codebook.encode(self.train)
            scaler = (
                Scaler.fit(encoded_df, self.features) if settings.standardize else None
            )
            predictor = fit_logistic(
                scaler.transform(encoded_df) if scaler else encoded_df,
                self.features,
                self.label,
                settings,
            )
        signature = Signature.infer(self.rows, self.features, [self.label])
        return PackagedModel(
            predictor, signature, self.codebook, scaler, asdict(settings), self.lookups
        )

    def evaluate(self, model: PackagedModel, split_name: str = "test") -> Row:
        """Score one split and return its metrics from ``summarise``."""
        return self.summarise(model.score(part(self.rows, split_name)))

    def summarise(self, scored_df: DataFrame) -> Row:
        """Return confusion matrix counts, binary metrics and ``n_skipped``, the number of unscored rows."""
        n_skipped = count_if(isnull("prediction")).alias("n_skipped")
        return with_binary_rates(
            scored_df.agg(*outcome_counts(self.label), n_skipped)
        ).first()

    def first_rows(self, n_rows: int) -> DataFrame:
        """Return the first ``n_rows`` training rows, ordered by row ID for determinism."""
        return self.train.orderBy(ROW_ID).limit(n_rows)

    def input_example(self, n_rows: int = 5) -> list[dict[str, Any]]:
        """Return the features of ``first_rows``, to be saved with a model."""
        return [
            row.asDict()
            for row in self.first_rows(n_rows).select(*self.features).collect()
        ]
