"""CSV I/O: write a feed of lines as files, read files as raw lines, and read and write reports."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    substr,
    url_decode,
    url_encode,
    when,
)

LINES_PER_CHUNK = 500_000

_SOURCE_COLUMN = "source"
_SOURCE_PREFIX = "file-"
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class CsvHeaderError(ValueError):
    """Raised when a file's first line does not list the expected column names in order."""


def write_csv_files(
    lines: DataFrame, path: str, lines_per_chunk: int = LINES_PER_CHUNK
) -> None:
    """Write ``file_name, line_no, line_text`` rows as CSV files, partitioned by file name.

    Line 0 is the header shared by all files. Large files are split into chunks that each start with
    the header, so no single task has to write an entire file.
    """
    is_header = col("line_no") == 0
    header = lines.filter(is_header).first()
    chunk_id = floor(col("line_no") / lines_per_chunk).alias("piece")
    chunked_df = lines.select("file_name", chunk_id, "line_no", "line_text")
    headers_df = (
        chunked_df.select("file_name", "piece")
        .distinct()
        .select("*", lit(0), lit(header and header.line_text))
    )
    # The prefix stops partition type inference from reading names like "" and "007" as null or a number.
    source = concat(lit(_SOURCE_PREFIX), url_encode("file_name")).alias(_SOURCE_COLUMN)
    (
        chunked_df.filter(~is_header)
        .union(headers_df)
        .select(source, "piece", "line_no", "line_text")
        .repartition(_SOURCE_COLUMN, "piece")
        .sortWithinPartitions(_SOURCE_COLUMN, "piece", ~is_header, "line_no")
        .drop("line_no")
        .write.partitionBy(_SOURCE_COLUMN, "piece")
        .text(path)
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the header columns shared by all files in ``path``, or an empty list if there are no files."""
    try:
        return (
            spark.read.options(recursiveFileLookup=True, **_LOSSLESS_CSV_OPTIONS)
            .csv(path)
            .columns
        )
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return []
        raise


def read_lines(spark: SparkSession, path: str, header: Sequence[str]) -> DataFrame:
    """Read the files in ``path`` as ``file_name, line_text`` rows, with ``origin`` metadata for ``drop_headers``.

    Unlike Spark's CSV reader, this preserves empty lines and data lines identical to the header.
    """
    text_df = spark.read.text(path)
    if _SOURCE_COLUMN in text_df.columns:
        file_name = url_decode(substr(_SOURCE_COLUMN, lit(len(_SOURCE_PREFIX) + 1)))
    else:
        file_name = col("_metadata.file_name")
    origin = struct(
        "_metadata.file_path",
        when(
            col("_metadata.file_block_start") == 0, monotonically_increasing_id()
        ).alias("place"),
        col("value")
        .rlike(r"\A" + ",".join(f'"?{re.escape(name)}"?' for name in header) + r"\z")
        .alias("like_header"),
    )
    return text_df.select(
        file_name.alias("file_name"),
        col("value").alias("line_text"),
        origin.alias("origin"),
    )


def drop_headers(lines: DataFrame) -> DataFrame:
    """Validate and drop each file's header from a cached DataFrame derived from ``read_lines``.

    Columns are resolved by position, so an unexpected first line raises ``CsvHeaderError`` before any row is loaded.
    """
    matches_header = col("origin.like_header")
    position = col("origin.place")
    files_df = lines.groupBy("origin.file_path").agg(
        min_by(matches_header, position).alias("is_sound")
    )
    if invalid_file := files_df.filter("NOT is_sound").first():
        raise CsvHeaderError(
            f"{invalid_file.file_path} does not begin with the expected header"
        )
    is_first = (
        row_number().over(
            Window.partitionBy("origin.file_path").orderBy(position.asc_nulls_last())
        )
        == 1
    )
    repeated_headers_df = (
        lines.filter(matches_header).withColumn("origin", is_first).filter("NOT origin")
    )
    return (
        lines.filter(~matches_header)
        .drop("origin")
        .unionByName(repeated_headers_df.drop("origin"))
    )


def write_report(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write ``df`` as CSV with a header, globally sorted by ``order``."""
    df.orderBy(*order).write.options(**_LOSSLESS_CSV_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read well-formed CSV files with a header, inferring types if no ``schema`` is given."""
    # With a custom null marker, unquoted empty fields are null and quoted ones stay empty strings.
    reader = spark.read.options(
        multiLine=True, mode="FAILFAST", nullValue="\0", **_LOSSLESS_CSV_OPTIONS
    )
    return reader.csv(
        path, schema=schema, inferSchema=schema is None, enforceSchema=False
    )
