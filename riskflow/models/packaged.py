"""A predictor bundled with the preprocessing needed to score raw rows, saved as one directory."""

from __future__ import annotations

import platform
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

import riskflow
from riskflow.models.forest import Forest
from riskflow.models.forest.compression import COMPRESSED_SCHEMA, is_compressed
from riskflow.models.forest.trees import SUBTREES_FILE_OPTIONS, SUBTREES_SCHEMA
from riskflow.models.linear import LinearModel
from riskflow.models.signature import Signature
from riskflow.operators.encoding import Codebook
from riskflow.operators.lookups import FeatureLookup
from riskflow.operators.scaling import Scaler
from riskflow.sources.documents import read_document, write_document


@dataclass(frozen=True)
class PackagedModel:
    """A predictor whose encoding and scaling are fixed at fit time, so rows are scored independently.

    ``config`` holds the training settings; ``lookups`` specify where to fetch the features by key.
    """

    predictor: LinearModel | Forest
    signature: Signature
    codebook: Codebook
    scaler: Scaler | None = None
    config: dict[str, Any] = field(default_factory=dict)
    lookups: Sequence[FeatureLookup] = ()

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` to raw rows, resolving the features by name.

        Both are null for a row with a null, non-finite or unseen value. All other columns are unchanged.
        """
        self.signature.check(df)
        transformed_columns = list(
            self.scaler.means if self.scaler else self.codebook.columns
        )
        encoded_df = self.codebook.encode(
            df.withColumns({f"_raw_{name}": col(name) for name in transformed_columns})
        )
        scored_df = self.predictor.score(
            self.scaler.transform(encoded_df) if self.scaler else encoded_df
        )
        restored_df = scored_df.withColumns(
            {name: col(f"_raw_{name}") for name in transformed_columns}
        )
        return restored_df.drop(*(f"_raw_{name}" for name in transformed_columns))

    def predict(self, *columns: Column | str) -> Column:
        """Return the prediction as a column expression, given the inputs in signature order.

        Supports models of any size, as each task loads the trees and codes one chunk at a time. For a model
        as large as the data, ``score`` is cheaper because it can use a join instead.
        """
        input_columns = (
            col(column) if isinstance(column, str) else column for column in columns
        )
        values = dict(zip(self.signature.inputs, input_columns, strict=True))
        values |= {
            name: self.codebook.code(name, values[name])
            for name in self.codebook.columns
        }
        if self.scaler:
            values = {
                name: self.scaler.standardized(name, value)
                for name, value in values.items()
            }
        return self.predictor.predict(values)

    def save(
        self,
        spark: SparkSession,
        path: str,
        input_example: Sequence[dict[str, Any]] = (),
    ) -> list[str]:
        """Write the model to the new directory ``path`` and return the names of its artifacts.

        The manifest is written last, so a partially saved model cannot be loaded.
        """
        self.codebook.save(spark, f"{path}/codebook")
        if isinstance(self.predictor, Forest):
            trees_df = self.predictor.stored
            trees_df.write.options(**SUBTREES_FILE_OPTIONS).parquet(f"{path}/trees")
            directories = ["codebook", "trees"]
            predictor = {
                "forest": {
                    "features": self.predictor.features,
                    "compressed": is_compressed(trees_df),
                }
            }
        else:
            directories = ["codebook"]
            predictor = {"linear": asdict(self.predictor)}
        documents = {
            "config.json": self.config,
            "signature.json": asdict(self.signature),
            "input_example.json": list(input_example),
            "environment.json": {
                "python": platform.python_version(),
                "pyspark": spark.version,
                "riskflow": riskflow.__version__,
            },
            "manifest.json": {
                **predictor,
                "scaler": asdict(self.scaler) if self.scaler else None,
                "lookups": [asdict(lookup) for lookup in self.lookups],
            },
        }
        for name, document in documents.items():
            write_document(spark, f"{path}/{name}", document)
        return [*directories, *documents]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PackagedModel:
        """Load a model written by ``save``."""
        manifest = read_document(spark, f"{path}/manifest.json")
        if "forest" in manifest:
            schema = (
                COMPRESSED_SCHEMA
                if manifest["forest"].get("compressed")
                else SUBTREES_SCHEMA
            )
            trees_df = spark.read.schema(schema).parquet(f"{path}/trees")
            predictor = Forest(trees_df, manifest["forest"]["features"])
        else:
            predictor = LinearModel.from_dict(manifest["linear"])
        return cls(
            predictor,
            Signature(**read_document(spark, f"{path}/signature.json")),
            Codebook.load(spark, f"{path}/codebook"),
            Scaler(**manifest["scaler"]) if manifest["scaler"] else None,
            read_document(spark, f"{path}/config.json"),
            [FeatureLookup(**lookup) for lookup in manifest["lookups"]],
        )
