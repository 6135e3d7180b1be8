"""Parsing of CSV lines into typed rows and rejected lines, using a declared or inferred schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, struct, when

from riskflow.functions.csv_text import (
    TYPES_NARROWEST_FIRST,
    is_valid_csv_line,
    narrowest_type_index,
    split_fields,
    cast_field,
)
from riskflow.operators.columns import with_column_no_inline
from riskflow.schemas import quote_identifier


def validate_lines(lines: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse ``line_text`` once and add the typed ``record``, a ``reason`` and a ``column_name``.

    ``reason`` is null for a valid line, otherwise the first of ``blank``, ``bad_quoting``, ``field_count``
    and ``bad_number`` that applies. For ``bad_number``, ``column_name`` is the first column that failed
    to cast. Only rejected lines keep their text.
    """
    line = col("line_text")
    aliases = {name: f"_field{position}" for position, name in enumerate(types)}
    fields = when(
        is_valid_csv_line(line, len(types)), split_fields(line, list(aliases.values()))
    )
    fields_df = with_column_no_inline(lines, "_fields", fields).select("*", "_fields.*")

    record = struct(
        *(
            cast_field(aliases[name], data_type).alias(name)
            for name, data_type in types.items()
        )
    )
    cast_failures = [
        when(
            expr(
                f"{aliases[name]} IS NOT NULL AND record.{quote_identifier(name)} IS NULL"
            ),
            name,
        )
        for name, data_type in types.items()
        if data_type != "string"
    ]
    reason = (
        when(line == "", "blank")
        .when(
            col("_fields").isNull(),
            when(is_valid_csv_line(line), "field_count").otherwise("bad_quoting"),
        )
        .when(col("column_name").isNotNull(), "bad_number")
    )
    return (
        with_column_no_inline(fields_df, "record", record)
        .withColumn("column_name", coalesce(*cast_failures, lit(None).cast("string")))
        .select(*lines.columns, "record", reason.alias("reason"), "column_name")
        .withColumn("line_text", when(isnotnull("reason"), line))
    )


def get_valid_rows(validated_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return ``passthrough_columns`` followed by the typed fields of each valid line."""
    return validated_df.filter(col("reason").isNull()).select(
        *passthrough_columns, "record.*"
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    return validated_df.filter(col("reason").isNotNull()).drop("record")


def infer_types(raw_df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type that fits all values of each string column; ``string`` if it has no values."""
    type_indices = raw_df.agg(
        *(F.max(narrowest_type_index(name)) for name in raw_df.columns)
    ).first()
    return {
        name: "string" if type_index is None else TYPES_NARROWEST_FIRST[type_index]
        for name, type_index in zip(raw_df.columns, type_indices)
    }


def with_inferred_types(raw_df: DataFrame) -> DataFrame:
    """Cast every column of ``raw_df`` to the type inferred from all rows."""
    types = infer_types(raw_df)
    return raw_df.selectExpr(
        *(
            f"CAST({quote_identifier(n)} AS {data_type}) AS {quote_identifier(n)}"
            for n, data_type in types.items()
        )
    )
