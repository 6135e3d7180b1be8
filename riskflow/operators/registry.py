"""Derive model registry state and history from the registry event log.

Events are applied in ``event_ts``, then ``event_id`` order, regardless of arrival order:

* a creation initialises (or resets) its version in stage ``None``;
* a transition sets the stage, and with ``archive_existing`` archives the model's other versions in that stage;
* a deletion removes one version, or all versions of a model;
* an update to a version that does not exist at that time is a no-op.

The log may be heavily skewed towards one model, so a model's events are never replayed sequentially in a
single task. Each rule is expressed as a lookup of the previous (or next) event of a given type, which
``look_back`` computes for groups of any size.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from riskflow.functions.model_uris import (
    LATEST,
    RUNS_SCHEME,
    highest_version,
    extract_model_name,
    model_uri,
    possible_run_ids,
    extract_run_id,
    extract_model_selector,
    parse_version_number,
    version_order,
)
from riskflow.functions.numeric import finite_or_null
from riskflow.operators.intervals import as_of_join, greatest_over_time
from riskflow.operators.ordered import look_back, rank_in_group
from riskflow.operators.runs import FINISHED, coalesce_metrics
from riskflow.operators.skew import (
    find_hot_buckets,
    build_hot_key_predicate,
    lookup_join,
)

CREATED = "MODEL_VERSION_CREATED"
TRANSITIONED = "MODEL_VERSION_TRANSITIONED_STAGE"
VERSION_DESCRIBED = "MODEL_VERSION_DESCRIBED"
VERSION_DELETED = "MODEL_VERSION_DELETED"
MODEL_DESCRIBED = "REGISTERED_MODEL_DESCRIBED"
MODEL_DELETED = "REGISTERED_MODEL_DELETED"

NO_STAGE = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"
STAGES = (NO_STAGE, STAGING, PRODUCTION, ARCHIVED)
DELETED = "Deleted"

VERSION_KEY = ("model_name", "model_version")
EVENT_ORDER_COLUMNS = ("event_ts", "event_id")


class _SkewInfo(NamedTuple):
    """Event skew: which models, if any, are hot keys, and whether any single version is also hot."""

    by_model: Column | bool
    by_version: bool

    @classmethod
    def of(cls, events: DataFrame) -> _SkewInfo:
        by_model = build_hot_key_predicate(events, ["model_name"])
        return cls(
            by_model,
            by_model is not False and bool(find_hot_buckets(events, VERSION_KEY)),
        )


def is_event_type(*event_types: str) -> Column:
    """Return a predicate that checks whether ``event_type`` is in ``event_types``."""
    return col("event_type").isin(*event_types)


def get_version_states(events: DataFrame) -> DataFrame:
    """Return each version's source, final stage, description and deletion flag since its latest creation."""
    event_order = struct(*EVENT_ORDER_COLUMNS)
    state = struct("creation", "closing_stage", "ended_by")
    description = struct(
        when(is_event_type(VERSION_DESCRIBED), col("description")).alias("text")
    )
    return (
        _replay_events(events, _SkewInfo.of(events))
        .groupBy(*VERSION_KEY)
        .agg(
            max_by(
                state, when(is_event_type(CREATED, TRANSITIONED), event_order)
            ).alias("state"),
            max_by(
                description,
                when(is_event_type(CREATED, VERSION_DESCRIBED), event_order),
            ).alias("note"),
        )
        .select(
            *VERSION_KEY,
            col("state.creation.event_ts").alias("created_at"),
            "state.creation.source_uri",
            col("state.closing_stage").alias("stage"),
            col("note.text").alias("description"),
            col("state.ended_by").isNotNull().alias("is_deleted"),
        )
    )


def get_live_versions(events: DataFrame) -> DataFrame:
    """Return ``model_name, model_version, stage, source_uri`` for versions that exist after all events."""
    current = _get_stage_changes(events, _SkewInfo.of(events)).filter(
        isnull("ended_by")
    )
    return current.select(
        *VERSION_KEY, col("closing_stage").alias("stage"), "creation.source_uri"
    )


def summarise_models(events: DataFrame) -> DataFrame:
    """Return the highest version (overall and per stage) and description of each model with a live version."""
    version = col("model_version")
    versions = (
        get_live_versions(events)
        .groupBy("model_name")
        .agg(
            count("*").alias("n_versions"),
            highest_version(version).alias("latest_version"),
            highest_version(when(col("stage") == PRODUCTION, version)).alias(
                "production_version"
            ),
            highest_version(when(col("stage") == STAGING, version)).alias(
                "staging_version"
            ),
        )
    )
    description = when(is_event_type(MODEL_DESCRIBED), col("description"))
    descriptions = (
        events.filter(is_event_type(MODEL_DESCRIBED, MODEL_DELETED))
        .groupBy("model_name")
        .agg(max_by(description, struct(*EVENT_ORDER_COLUMNS)).alias("description"))
    )
    return versions.join(descriptions, "model_name", "left")


def get_stage_intervals(events: DataFrame) -> DataFrame:
    """Return one row per interval a version spent in a stage, with its start and end events and timestamps."""
    skew = _SkewInfo.of(events)
    ended_by = col("ended_by")
    # A creation is emitted from its own row; a transition to the current stage is a no-op.
    ends_interval = (ended_by["event_type"] != CREATED) & ~ended_by["stage"].eqNullSafe(
        col("closing_stage")
    )
    changes = array(
        when(is_event_type(CREATED), _event_struct()),
        col("archived_by").withField("stage", lit(ARCHIVED)),
        when(ends_interval, ended_by),
    )
    boundaries = (
        _get_stage_changes(events, skew)
        .select(*VERSION_KEY, inline(changes))
        .dropna(subset="event_id")
    )
    is_hot = skew.by_model if skew.by_version else False
    intervals = look_back(
        boundaries,
        VERSION_KEY,
        _event_order_desc(),
        last={"next": _event_struct()},
        sliced=is_hot,
    )
    return intervals.dropna(subset="stage").select(
        *VERSION_KEY,
        col("event_id").alias("from_event_id"),
        "stage",
        col("event_ts").alias("valid_from"),
        col("next.event_ts").alias("valid_to"),
        col("next.event_id").alias("to_event_id"),
    )


def find_unarchived_deletes(events: DataFrame) -> DataFrame:
    """Return one row per delete event and version it removed from a stage other than ``Archived``."""
    is_deleted = col("ended_by.event_type").isin(VERSION_DELETED, MODEL_DELETED)
    return (
        _get_stage_changes(events, _SkewInfo.of(events))
        .filter(is_deleted & (col("closing_stage") != ARCHIVED))
        .select(
            "ended_by.event_id",
            "model_version",
            "model_name",
            "ended_by.event_type",
            "ended_by.event_ts",
            col("closing_stage").alias("stage"),
        )
    )


def join_source_runs(
    events: DataFrame, runs: DataFrame, *metric_names: str
) -> DataFrame:
    """Join each live version to its source run, adding the run's experiment and the requested metrics."""
    versions = get_live_versions(events).select(
        *VERSION_KEY,
        model_uri(col("model_name"), col("model_version")).alias("model_uri"),
        "stage",
        extract_run_id(col("source_uri")).alias("run_id"),
    )
    run_info = runs.select(
        "run_id",
        "experiment_id",
        *(coalesce_metrics(name).alias(name) for name in metric_names),
    )
    joined = lookup_join(
        versions, run_info, ["run_id"], keys=_get_source_run_ids(events)
    )
    return joined.select(*versions.columns, "experiment_id", *metric_names)


def compare_promotions(
    events: DataFrame, runs: DataFrame, metric_name: str
) -> DataFrame:
    """Compare the source run's metric for each promotion to Production with the model's previous promotion."""
    skew = _SkewInfo.of(events)
    promotions = (
        _get_stage_changes(events, skew)
        .filter(
            (col("ended_by.stage") == PRODUCTION) & (col("closing_stage") != PRODUCTION)
        )
        .select(
            "ended_by.event_ts",
            "ended_by.event_id",
            *VERSION_KEY,
            extract_run_id(col("creation.source_uri")).alias("run_id"),
        )
    )
    run_metrics = runs.select(
        "run_id", finite_or_null(coalesce_metrics(metric_name)).alias(metric_name)
    )
    joined = lookup_join(promotions, run_metrics, ["run_id"])
    previous = {"previous": struct("model_version", metric_name)}
    return look_back(
        joined, ["model_name"], EVENT_ORDER_COLUMNS, last=previous, sliced=skew.by_model
    ).select(
        "event_id",
        *VERSION_KEY,
        metric_name,
        col("previous.model_version").alias("previous_version"),
        col(f"previous.{metric_name}").alias(f"previous_{metric_name}"),
        (col(metric_name) < col(f"previous.{metric_name}")).alias("is_worse"),
    )


def resolve_uris(uris: DataFrame, events: DataFrame) -> DataFrame:
    """Resolve each distinct ``model_uri`` to a live version and the source URI of its saved model."""
    version = col("model_version")
    stage = col("stage")
    digits_pattern = r"\A[0-9]+\z"
    selectors = array(
        when(version.rlike(digits_pattern), version),
        lit(LATEST),
        when(~stage.rlike(digits_pattern) & (stage != LATEST), stage),
    )
    version_lookup = (
        get_live_versions(events)
        .withColumn("selector", explode(selectors))
        .groupBy(col("model_name").alias("asked_name"), "selector")
        .agg(
            max_by(struct(*VERSION_KEY, "source_uri"), version_order(version)).alias(
                "pick"
            )
        )
    )
    uri = col("model_uri")
    # Non-registry URIs match nothing. Use the URI itself as the name to avoid skew on a null join key.
    model_name = coalesce(extract_model_name(uri), uri)
    parsed_uris = uris.select(
        uri,
        model_name.alias("asked_name"),
        extract_model_selector(uri).alias("selector"),
    )
    return parsed_uris.join(version_lookup, ["asked_name", "selector"], "left").select(
        uri,
        "pick.model_name",
        "pick.model_version",
        when(uri.startswith(RUNS_SCHEME), uri)
        .otherwise(col("pick.source_uri"))
        .alias("source_uri"),
    )


def join_version_as_of(
    requests: DataFrame, events: DataFrame, timestamp_col: str, *stages: str
) -> DataFrame:
    """Add ``model_version``: the highest version of ``model_name`` in ``stage`` as of ``timestamp_col``."""
    join_keys = ["model_name", "stage"]
    intervals = get_stage_intervals(events).filter(col("stage").isin(*stages))
    timeline = greatest_over_time(
        intervals,
        join_keys,
        ["model_version", "from_event_id"],
        version_order(col("model_version")),
    )
    joined = as_of_join(requests, timeline, join_keys, timestamp_col)
    return joined.select(*requests.columns, col("greatest.text").alias("model_version"))


def assign_pending_versions(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Assign the next available model version to each finished run that is pending registration."""
    creations = events.filter(is_event_type(CREATED))
    source_run_id = explode(possible_run_ids(col("source_uri"))).alias("run_id")
    registered = creations.select("model_name", source_run_id).distinct()
    highest = creations.groupBy("model_name").agg(
        F.max(parse_version_number(col("model_version"))).alias("base")
    )
    candidates = (
        runs.filter(col("status") == FINISHED)
        .select("run_id", "end_time", col("registered_model_name").alias("model_name"))
        .dropna(subset="model_name")
    )
    pending = candidates.join(registered, ["model_name", "run_id"], "left_anti")
    ranked = rank_in_group(
        lookup_join(pending, highest, ["model_name"], keys=candidates),
        ["model_name"],
        [asc_nulls_last("end_time"), asc("run_id")],
        "n_ahead",
        sliced=build_hot_key_predicate(candidates, ["model_name"]),
    )
    version = (zeroifnull("base") + col("n_ahead") + 1).cast("string")
    return ranked.select("run_id", "model_name", version.alias("model_version"))


def _get_source_run_ids(events: DataFrame) -> DataFrame:
    return events.filter(is_event_type(CREATED)).select(
        extract_run_id(col("source_uri")).alias("run_id")
    )


def _event_order_desc() -> list[Column]:
    return [desc(name) for name in EVENT_ORDER_COLUMNS]


def _event_struct() -> Column:
    """Build a struct of the fields that other events look up. These structs sort in event order."""
    return struct(*EVENT_ORDER_COLUMNS, "event_type", "stage")


def _get_stage_changes(events: DataFrame, skew: _SkewInfo) -> DataFrame:
    return _replay_events(events.filter(~is_event_type(VERSION_DESCRIBED)), skew)


def _replay_events(events: DataFrame, skew: _SkewInfo) -> DataFrame:
    """Return the creation, transition and description events that took effect, each with its ``creation``.

    For events that set a ``stage``, ``ended_by`` is the same version's next creation, transition
    or deletion; ``archived_by`` is another version's transition that archived it before then;
    and ``closing_stage`` is the resulting final stage.
    """
    if isinstance(is_hot := skew.by_model, Column):
        unskewed = _replay_events(
            events.filter(~is_hot), _SkewInfo(by_model=False, by_version=False)
        )
        return unskewed.unionByName(
            _replay_events(events.filter(is_hot), skew._replace(by_model=True))
        )

    stage = when(is_event_type(CREATED), NO_STAGE).when(
        is_event_type(TRANSITIONED), col("to_stage")
    )
    is_version_event = col("model_version").isNotNull() & (
        stage.isNotNull() | is_event_type(VERSION_DELETED, VERSION_DESCRIBED)
    )
    df = events.filter(is_version_event | is_event_type(MODEL_DELETED)).withColumn(
        "stage", stage
    )
    newest_first = _event_order_desc()

    # Deleting a model ends its current generation (``era``); versions do not carry over to the next.
    # The same pass deduplicates redelivered events, which are adjacent in sort order.
    lookahead = {
        "era_end": when(is_event_type(MODEL_DELETED), _event_struct()),
        "next_id": col("event_id"),
    }
    df = (
        look_back(
            df, ["model_name"], newest_first, last=lookahead, sliced=skew.by_model
        )
        .filter(
            ~is_event_type(MODEL_DELETED) & ~col("next_id").eqNullSafe(col("event_id"))
        )
        .withColumn("era", col("era_end.event_id"))
    )
    partition_keys = [*VERSION_KEY, "era"]

    # A version exists at the time of an event if its most recent creation or deletion is a creation.
    creation = struct("event_type", "event_ts", "source_uri")
    lifecycle_event = {
        "creation": when(is_event_type(CREATED, VERSION_DELETED), creation)
    }
    df = (
        look_back(
            df,
            partition_keys,
            EVENT_ORDER_COLUMNS,
            last=lifecycle_event,
            sliced=skew.by_version,
        )
        .withColumn(
            "creation",
            when(is_event_type(CREATED), creation).otherwise(col("creation")),
        )
        .filter(col("creation.event_type") == CREATED)
    )

    next_version_event = {
        "next_own": when(~is_event_type(VERSION_DESCRIBED), _event_struct())
    }
    df = look_back(
        df,
        partition_keys,
        newest_first,
        last=next_version_event,
        sliced=skew.by_version,
    )
    df = df.filter(~is_event_type(VERSION_DELETED)).withColumn(
        "ended_by", coalesce("next_own", "era_end")
    )

    next_archival = {
        "next_sweep": when(
            is_event_type(TRANSITIONED) & col("archive_existing"), _event_struct()
        )
    }
    df = look_back(
        df,
        ["model_name", "stage"],
        newest_first,
        last=next_archival,
        sliced=skew.by_model,
    )
    is_before_end = isnull("ended_by") | (col("next_sweep") < col("ended_by"))
    df = df.withColumn(
        "archived_by",
        when(is_before_end & (col("stage") != ARCHIVED), col("next_sweep")),
    )
    return df.withColumn(
        "closing_stage", when(isnull("archived_by"), col("stage")).otherwise(ARCHIVED)
    )
