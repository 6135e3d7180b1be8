"""Label encoding for categorical columns: fit on training data, then apply to any DataFrame."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import arrow_udf, asc, col, count, desc, row_number

from riskflow.functions.literals import constant_array, array_index_of
from riskflow.limits import MAX_BROADCAST_KEYS
from riskflow.operators.blocks import BroadcastParts, rebatch
from riskflow.operators.ordered import rank_in_group
from riskflow.operators.skew import build_hot_key_predicate, lookup_join
from riskflow.session import materialize
from riskflow.sources.documents import read_document, write_document

CodeOrder = Literal["sorted", "frequency"]

MAX_LISTED_CATEGORIES = 256
INDEX_SUFFIX = "_si"

_CODES_SCHEMA = "category string, code int, column_name string"


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the non-null values of all ``columns`` in one scan, returning ``column_name, category, n_rows``."""
    values = df.unpivot([], list(columns), "column_name", "category").dropna(
        subset="category"
    )
    return values.groupBy("column_name", "category").agg(count("*").alias("n_rows"))


def rank_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``category_counts`` with each category's zero-based ``sorted_code`` and ``frequency_code``."""
    counts = materialize(category_counts(df, columns))
    is_hot_key = build_hot_key_predicate(counts, ["column_name"])
    for order in ("sorted", "frequency"):
        counts = rank_in_group(
            counts,
            ["column_name"],
            _ordering(order),
            f"{order}_code",
            sliced=is_hot_key,
        )
    return counts


@dataclass(frozen=True)
class Codebook:
    """Category-to-code mappings for a set of string columns.

    Low-cardinality columns are stored in ``listed`` and encoded with an expression. Mappings for the
    other columns stay distributed in ``table`` and are applied with a join, so cardinality is unbounded.
    """

    columns: list[str]
    listed: dict[str, list[str]]
    table: DataFrame | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], order: CodeOrder = "sorted"
    ) -> Codebook:
        """Assign zero-based codes to each column's values, ordered by code point or descending frequency."""
        if not columns:
            return cls([], {})
        counts = category_counts(df, columns)
        rank = row_number().over(
            Window.partitionBy("column_name").orderBy(*_ordering(order))
        )
        # Fetch one category past the limit to detect columns that need the lookup table. Spark applies
        # this limit in each task before the shuffle.
        top_categories = counts.withColumn("place", rank).filter(
            col("place") <= MAX_LISTED_CATEGORIES + 1
        )
        categories: dict[str, list[str]] = {name: [] for name in columns}
        for row in sorted(top_categories.collect(), key=lambda row: row.place):
            categories[row.column_name].append(row.category)

        listed = {
            name: values
            for name, values in categories.items()
            if len(values) <= MAX_LISTED_CATEGORIES
        }
        if len(listed) == len(categories):
            return cls(list(columns), listed)
        counts = category_counts(df, [name for name in columns if name not in listed])
        codes = rank_in_group(
            materialize(counts), ["column_name"], _ordering(order), "code"
        )
        table = codes.select("category", col("code").cast("int"), "column_name")
        return cls(list(columns), listed, materialize(table))

    def code(self, name: str, text: Column) -> Column:
        """Encode ``text`` using the mapping for column ``name``. Unseen categories map to null.

        A column expression cannot join, so high-cardinality mappings are broadcast and read one chunk at a time.
        """
        if name in self.listed:
            return array_index_of(constant_array(self.listed[name], "string"), text)
        spark = self.table.sparkSession
        codes = self.table.filter(col("column_name") == name).drop("column_name")
        size = MAX_BROADCAST_KEYS.of(spark)
        chunks = (
            codes.filter(col("code").between(low, low + size - 1))
            for low in range(0, codes.count(), size)
        )
        broadcast_chunks = BroadcastParts(spark, (chunk.toArrow() for chunk in chunks))

        @arrow_udf("int")
        def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in rebatch(batches):
                encoded = pa.nulls(len(batch), pa.int32())
                for chunk in broadcast_chunks:
                    encoded = pc.coalesce(
                        encoded,
                        chunk["code"]
                        .take(pc.index_in(batch, chunk["category"]))
                        .combine_chunks(),
                    )
                yield encoded

        return look_up(text)

    def encode(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Encode each column in place, or as a new column if ``suffix`` is set. Unseen categories map to null."""
        joined_df = df
        for name in self.columns:
            if name not in self.listed:
                codes = self.table.filter(col("column_name") == name)
                codes = codes.select(
                    col("category").alias(name), col("code").alias(f"_code_{name}")
                )
                joined_df = lookup_join(joined_df, codes, [name], keys=df)
        encoded_cols = {
            name
            + suffix: (
                self.code(name, col(name))
                if name in self.listed
                else col(f"_code_{name}")
            )
            for name in self.columns
        }
        return joined_df.withColumns(encoded_cols).select(
            *dict.fromkeys([*df.columns, *encoded_cols])
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the codebook to a new directory at ``path``."""
        if self.table is not None:
            self.table.write.partitionBy("column_name").parquet(f"{path}/codes")
        write_document(
            spark,
            f"{path}/codebook.json",
            {"columns": self.columns, "listed": self.listed},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebook:
        """Load a codebook written by ``save``."""
        metadata = read_document(spark, f"{path}/codebook.json")
        if len(metadata["listed"]) == len(metadata["columns"]):
            return cls(**metadata)
        return cls(
            **metadata, table=spark.read.schema(_CODES_SCHEMA).parquet(f"{path}/codes")
        )


def assemble_vectors(
    df: DataFrame, numeric_cols: Sequence[str], codebook: Codebook
) -> DataFrame:
    """Add a ``features`` vector of numeric then encoded columns. Rows with null, NaN or unseen values are dropped."""
    input_cols = [*numeric_cols, *(name + INDEX_SUFFIX for name in codebook.columns)]
    assembler = VectorAssembler(
        inputCols=input_cols, outputCol="features", handleInvalid="skip"
    )
    return assembler.transform(codebook.encode(df, INDEX_SUFFIX))


def get_vector_feature_names(df: DataFrame, column: str = "features") -> list[str]:
    """Return a vector column's feature names in index order, read from its ML attribute metadata."""
    attrs_by_type = df.schema[column].metadata["ml_attr"]["attrs"]
    attrs = [attr for group in attrs_by_type.values() for attr in group]
    return [attr["name"] for attr in sorted(attrs, key=lambda attr: attr["idx"])]


def _ordering(order: CodeOrder) -> list[Column]:
    return {
        "sorted": [asc("category")],
        "frequency": [desc("n_rows"), asc("category")],
    }[order]
