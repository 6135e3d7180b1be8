"""Loaders that write valid rows to a table and quarantine invalid rows so that no data is lost."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from riskflow.operators.csv_lines import (
    get_valid_rows,
    get_rejected_lines,
    validate_lines,
    with_inferred_types,
)
from riskflow.operators.keys import validate_and_deduplicate
from riskflow.operators.skew import repartition_if_small
from riskflow.session import cached
from riskflow.sources.csv_files import drop_headers
from riskflow.sources.versioned import WriteStep, VersionedTable
from riskflow.stores.workspace import Workspace


def load_lines(
    lines: DataFrame,
    types: Mapping[str, str],
    table: VersionedTable,
    quarantine: VersionedTable,
    step: WriteStep | None = None,
    replace: bool = False,
) -> None:
    """Parse CSV lines once, write valid rows with their ``file_name``, and quarantine the rest."""
    write = VersionedTable.overwrite if replace else VersionedTable.append
    with _cached_parsed_lines(lines, types) as parsed_df:
        write(quarantine, get_rejected_lines(parsed_df), step=step)
        write(table, get_valid_rows(parsed_df, "file_name"), step=step)


def create_with_inferred_types(
    lines: DataFrame,
    header: Sequence[str],
    table: VersionedTable,
    quarantine: VersionedTable,
) -> None:
    """Create ``table`` from the well-formed CSV lines, inferring types from all of them, and quarantine the rest."""
    with _cached_parsed_lines(lines, dict.fromkeys(header, "string")) as parsed_df:
        table.create(with_inferred_types(get_valid_rows(parsed_df)))
        quarantine.overwrite(get_rejected_lines(parsed_df))


def publish_features(
    workspace: Workspace,
    name: str,
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    description: str,
    data_sources: Sequence[str],
    step: WriteStep | None = None,
) -> None:
    """Create or overwrite a feature table with ``columns`` from rows with valid keys; quarantine the rest.

    Deduplication compares all columns, including those that are not published.
    """
    valid_df, rejected_df = validate_and_deduplicate(df, keys)
    workspace.quarantine(name).overwrite(rejected_df, step=step)
    features_df = valid_df.select(*keys, *columns)
    workspace.features.publish(
        name, keys, features_df, description=description, data_sources=data_sources
    )


@contextmanager
def _cached_parsed_lines(
    lines: DataFrame, types: Mapping[str, str]
) -> Iterator[DataFrame]:
    """Read, parse and cache the lines in a single pass, then drop headers if the lines came from files."""
    with cached(validate_lines(repartition_if_small(lines), types)) as parsed_df:
        yield drop_headers(parsed_df) if "origin" in lines.columns else parsed_df
