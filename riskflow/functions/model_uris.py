"""Model URIs (``models:/NAME/SELECTOR`` and ``runs:/RUN_ID/PATH``) and version ordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract,
    struct,
    substr,
    transform,
    when,
)

MODELS_SCHEME = "models:/"
RUNS_SCHEME = "runs:/"
LATEST = "latest"

_MODEL_URI_PATTERN = rf"\A{MODELS_SCHEME}([^/]*)/([^/]*)\z"
_RUN_URI_PATTERN = rf"\A{RUNS_SCHEME}([^/]+)/"


def _group(text: Column, pattern: str, index: int) -> Column:
    return when(text.rlike(pattern), regexp_extract(text, pattern, index))


def model_uri(name: Column, version: Column) -> Column:
    """Build the URI of a registered model version."""
    return concat(lit(MODELS_SCHEME), name, lit("/"), version)


def run_uri(run_id: Column, path: Column) -> Column:
    """Build the URI of a run artifact."""
    return concat(lit(RUNS_SCHEME), run_id, lit("/"), path)


def possible_run_ids(uri: Column) -> Column:
    """Return all candidate run ids for a ``runs:/RUN_ID/PATH`` URI, since an id may itself contain slashes."""
    uri_path = when(uri.startswith(RUNS_SCHEME), substr(uri, lit(len(RUNS_SCHEME) + 1)))
    repeated_paths = array_repeat(uri_path, regexp_count(uri_path, lit("/")))
    return transform(
        repeated_paths,
        lambda path, i: call_function("substring_index", path, lit("/"), i + 1),
    )


def extract_model_name(uri: Column) -> Column:
    """Extract NAME from ``models:/NAME/SELECTOR``; null if the URI does not match."""
    return _group(uri, _MODEL_URI_PATTERN, 1)


def extract_model_selector(uri: Column) -> Column:
    """Extract SELECTOR (a version number, a stage or ``latest``) from ``models:/NAME/SELECTOR``."""
    return _group(uri, _MODEL_URI_PATTERN, 2)


def extract_run_id(uri: Column) -> Column:
    """Extract RUN_ID from ``runs:/RUN_ID/PATH``; null if the URI does not match."""
    return _group(uri, _RUN_URI_PATTERN, 1)


def version_order(version: Column) -> Column:
    """Return a sort key that orders versions of any length numerically (``10`` after ``9``); null for null input."""
    return when(
        version.isNotNull(),
        struct(length(version).alias("length"), version.alias("text")),
    )


def highest_version(version: Column) -> Column:
    """Aggregate function: return the highest non-null version."""
    return F.max(version_order(version))["text"]


def parse_version_number(version: Column) -> Column:
    """Parse a version of 1 to 18 digits as a long; null for any other string."""
    return when(version.rlike(r"\A[0-9]{1,18}\z"), version).cast("long")
