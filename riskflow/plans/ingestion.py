"""Jobs that ingest loans from CSV and export them as JSON."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    from_json,
    inline,
    isnull,
    json_object_keys,
    lit,
    size,
    struct,
    zeroifnull,
)

from riskflow.operators.csv_lines import get_rejected_lines, validate_lines
from riskflow.operators.profiling import describe_columns
from riskflow.operators.skew import repartition_if_small
from riskflow.plans.loans import read_cleaned_loans
from riskflow.schemas import KEY, LOAN_TYPES
from riskflow.sources.csv_files import write_csv_files, read_header, read_lines
from riskflow.sources.json_files import read_records, write_records
from riskflow.sources.tables import read_table, create_local_df, stream_table
from riskflow.stores.loading import create_with_inferred_types, load_lines
from riskflow.stores.workspace import Workspace
from riskflow.streaming.ingest import ingest_csv_lines

_PROFILE_SCHEMA = "table_version int, column_name string, column_position int, data_type string, row_count bigint, null_count bigint"


def write_csv_feed(workspace: Workspace, data_dir: str) -> str:
    """Rebuild the CSV files from the table of raw lines, and return their directory."""
    csv_dir = workspace.new_export("loan_csv")
    write_csv_files(read_table(workspace.spark, data_dir, "loan_csv_lines"), csv_dir)
    return csv_dir


def csv_to_versioned_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the CSV files with inferred types, overwrite the table without its key column, and profile both versions."""
    workspace = Workspace(spark, work_dir)
    csv_dir = write_csv_feed(workspace, data_dir)
    table = workspace.table("inferred_loans")
    if header := read_header(spark, csv_dir):
        lines = read_lines(spark, csv_dir, header)
        create_with_inferred_types(
            lines, header, table, workspace.quarantine("inferred_loans")
        )
        table.overwrite(table.read().drop(KEY))

    def profile_version(version: int) -> DataFrame:
        return (
            describe_columns(table.read(version))
            .drop("n_non_finite")
            .select(lit(version), "*")
        )

    profiles = (profile_version(commit.version) for commit in table.history().collect())
    return reduce(
        DataFrame.union, profiles, create_local_df(spark, [], _PROFILE_SCHEMA)
    )


def csv_typed_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the CSV lines that match the declared loan schema into a table, and quarantine the rest."""
    workspace = Workspace(spark, work_dir)
    lines = read_lines(spark, write_csv_feed(workspace, data_dir), list(LOAN_TYPES))
    table = workspace.table("typed_loans")
    load_lines(
        lines, LOAN_TYPES, table, workspace.quarantine("typed_loans"), replace=True
    )
    return table.read()


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the CSV lines that fail schema validation, and quarantine them with their raw text for repair."""
    lines = read_table(spark, data_dir, "loan_csv_lines").filter(col("line_no") != 0)
    quarantine = Workspace(spark, work_dir).quarantine("loan_csv_lines")
    quarantine.overwrite(
        get_rejected_lines(validate_lines(repartition_if_small(lines), LOAN_TYPES))
    )
    return quarantine.read().drop("line_text")


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append streamed CSV lines to the loan table exactly once, and return load statistics for each file."""
    workspace = Workspace(spark, work_dir)
    table = workspace.table("streamed_loans")
    quarantine = workspace.quarantine("streamed_loans")
    lines = stream_table(spark, data_dir, "loan_csv_lines").filter(col("line_no") != 0)
    ingest_csv_lines(
        lines, LOAN_TYPES, table, quarantine, workspace.checkpoint("csv_ingest")
    ).awaitTermination()

    loaded = table.read().select("file_name", "loan_amnt")
    processed = loaded.unionByName(
        quarantine.read().select("file_name", "reason"), allowMissingColumns=True
    )
    return processed.groupBy("file_name").agg(
        count_if(isnull("reason")).alias("n_loaded"),
        count("reason").alias("n_rejected"),
        zeroifnull(F.sum("loan_amnt")).alias("total_loan_amnt"),
    )


def rows_to_json_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write every cleaned loan as the JSON record that a scoring client sends, and read it back.

    Each line holds the request payload in ``record`` and the member ID as a separate top-level field.
    """
    loans = read_cleaned_loans(spark, data_dir)
    path = Workspace(spark, work_dir).new_export("loan_records")
    schema = loans.drop(KEY).schema
    write_records(
        repartition_if_small(loans).select(KEY, struct(*schema.names).alias("record")),
        path,
    )
    records = read_records(
        spark, path, f"{KEY} bigint, record string"
    ).withColumnRenamed("record", "json_record")
    n_fields = size(json_object_keys("json_record")).alias("n_fields")
    return records.select(
        "*",
        n_fields,
        inline(array(from_json("json_record", schema, {"mode": "FAILFAST"}))),
    )
