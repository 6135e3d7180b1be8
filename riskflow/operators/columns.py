"""Column selection by type, and single-pass aggregation of the same statistics over many columns."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, inline, lit, struct
from pyspark.sql.types import BooleanType, NumericType, StringType

from riskflow.schemas import quote_identifier

FLOATING_TYPES = ("float", "double")


def split_by_type(
    df: DataFrame, exclude: Collection[str] = ()
) -> tuple[list[str], list[str]]:
    """Return the numeric (or boolean) and the string column names. Any other column must be in ``exclude``."""
    fields = [field for field in df.schema if field.name not in exclude]
    numeric_columns = [
        field.name
        for field in fields
        if isinstance(field.dataType, NumericType | BooleanType)
    ]
    string_columns = [
        field.name for field in fields if isinstance(field.dataType, StringType)
    ]
    if unsupported := [
        field.name
        for field in fields
        if field.name not in numeric_columns + string_columns
    ]:
        raise TypeError(
            f"neither numeric nor text, so convert or exclude: {', '.join(unsupported)}"
        )
    return numeric_columns, string_columns


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return whether a row has no null, NaN or infinite value in ``columns``. The result is never null."""
    types = dict(df.dtypes)
    predicates = [f"{quote_identifier(name)} IS NOT NULL" for name in columns]
    predicates += [
        f"abs({quote_identifier(name)}) < double('inf')"
        for name in columns
        if types[name] in FLOATING_TYPES
    ]
    return F.expr(" AND ".join(predicates))


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Callable[[str], Mapping[str, Column]],
    name: str = "column_name",
) -> DataFrame:
    """Return one row per column with the aggregates defined by ``statistics``, computed in a single scan."""
    structs = [
        struct(
            lit(column).alias(name),
            *(value.alias(key) for key, value in statistics(column).items()),
        )
        for column in columns
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate an expensive expression once for all downstream filters and projections.

    The optimiser inlines a projected expression into every filter that it pushes down, but does not
    inline the output of a generator.
    """
    return df.withColumn(name, explode(array(expr)))
