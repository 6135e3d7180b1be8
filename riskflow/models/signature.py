"""Model input and output schemas, validated before any row is scored."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Lossless widening casts.
_WIDER_TYPES = {
    "tinyint": {"smallint", "int", "bigint", "double"},
    "smallint": {"int", "bigint", "double"},
    "int": {"bigint", "double"},
    "float": {"double"},
}


class SignatureError(ValueError):
    """A model input is missing from a DataFrame or has a type that cannot be cast safely."""


@dataclass(frozen=True)
class Signature:
    """Ordered input and output columns with their Spark types."""

    inputs: dict[str, str]
    outputs: dict[str, str] = field(default_factory=dict)

    @classmethod
    def infer(
        cls, df: DataFrame, inputs: Sequence[str], outputs: Sequence[str] = ()
    ) -> Signature:
        """Infer the signature from the schema of ``df``."""
        types = dict(df.dtypes)
        return cls(
            {name: types[name] for name in inputs},
            {name: types[name] for name in outputs},
        )

    def check(self, df: DataFrame) -> None:
        """Raise ``SignatureError`` listing any missing or incompatible inputs. Extra columns and order are ignored."""
        types = dict(df.dtypes)
        errors = [
            f"{name} is {types.get(name, 'missing')}, expected {expected}"
            for name, expected in self.inputs.items()
            if types.get(name) != expected
            and expected not in _WIDER_TYPES.get(types.get(name), ())
        ]
        if errors:
            raise SignatureError("; ".join(errors))

    def align(self, df: DataFrame) -> DataFrame:
        """Select only the input columns, in signature order and cast to their declared types."""
        self.check(df)
        return df.select(
            *(col(name).cast(data_type) for name, data_type in self.inputs.items())
        )
