"""Loan views and training setup shared across jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskflow.models.training import Trainer
from riskflow.operators.columns import is_complete, split_by_type
from riskflow.operators.encoding import Codebook
from riskflow.operators.metrics import is_binary
from riskflow.operators.skew import repartition_if_small
from riskflow.operators.splits import TRAIN_TEST, part, split_at_random
from riskflow.schemas import DROPPED_COLUMNS, FEATURES, LABEL, SEED
from riskflow.sources.tables import read_table

RISK_MODEL = "default-risk-lr"


def read_cleaned_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all loans and drop the eleven unused columns, leaving the key, twelve features and label."""
    return read_table(spark, data_dir, "loans").drop(*DROPPED_COLUMNS)


def usable(loans: DataFrame) -> DataFrame:
    """Filter to rows valid for training: the label is 0 or 1, and every feature is non-null and finite."""
    return loans.filter(is_binary(LABEL) & is_complete(loans, FEATURES))


def build_loan_trainer(
    loans: DataFrame,
    split_weights: Mapping[str, int] = TRAIN_TEST,
    codes_from_train: bool = False,
) -> Trainer:
    """Build a trainer from a random split of the usable loans, label-encoding string features in sorted order.

    The encoding is fitted on all usable loans, or on the training split only if ``codes_from_train`` is set.
    """
    split_loans = repartition_if_small(
        split_at_random(usable(loans), split_weights, SEED)
    )
    _, categorical_columns = split_by_type(split_loans.select(*FEATURES))
    codebook = Codebook.fit(
        part(split_loans, "train") if codes_from_train else split_loans,
        categorical_columns,
    )
    return Trainer(split_loans, FEATURES, LABEL, codebook)
