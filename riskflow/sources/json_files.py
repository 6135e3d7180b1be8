"""JSON Lines I/O: one object per row, with nulls omitted and NaN and infinities encoded as strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskflow.sources.tables import FILES_PER_BATCH


def write_records(df: DataFrame, path: str) -> None:
    """Write one JSON object per row to a new directory at ``path``."""
    df.write.json(path, ignoreNullFields=True)


def read_records(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON records with an explicit schema, failing on any record that does not match it."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def stream_records(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream JSON files as they arrive in ``path``, enforcing the schema as ``read_records`` does."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    return reader.json(path, mode="FAILFAST")
