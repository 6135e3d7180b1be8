"""Operators for scoring gateway requests: attempts, responses and JSON payloads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from riskflow.functions.json_text import (
    array_elements,
    element_text,
    field_value,
    json_kind,
    object_fields,
    to_json_record,
    cast_json_value,
)
from riskflow.functions.literals import array_index_of
from riskflow.functions.numeric import sigmoid
from riskflow.functions.times import seconds_between, utc_hour
from riskflow.operators.columns import with_column_no_inline
from riskflow.operators.keys import with_surrogate_key
from riskflow.operators.skew import lookup_join

HTTP_OK = 200
HTTP_SERVICE_UNAVAILABLE = 503
CLIENT_TIMEOUT_SECONDS = 300
RECORDS_FIELD = "dataframe_records"

VOLUME_KEY = ("model_uri", "hour_start")


def filter_accepted(requests: DataFrame) -> DataFrame:
    """Return the rows for which the gateway responded with HTTP 200."""
    return requests.filter(col("http_status") == HTTP_OK)


def deduplicate_attempts(requests: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per ``attempt_id``."""
    return requests.dropDuplicates(["attempt_id"])


def build_payloads(
    df: DataFrame, key_col: str, columns: Sequence[str], records_per_request: int
) -> DataFrame:
    """Serialise ``columns`` as JSON records and batch them into as few requests as the size limit allows.

    Each request lists its rows' ``keys`` in record order, so responses can be matched back to rows.
    """
    row_number = col("_number")
    records = with_surrogate_key(df.select(key_col, *columns), "_number").select(
        expr(f"(_number - 1) div {int(records_per_request)} + 1 AS request_id"),
        struct(
            row_number, col(key_col).alias("key"), to_json_record(columns).alias("text")
        ).alias("record"),
    )
    requests = records.groupBy("request_id").agg(
        sort_array(collect_list("record")).alias("records")
    )
    return requests.select(
        "request_id",
        col("records.key").alias("keys"),
        to_json(struct(col("records.text").alias(RECORDS_FIELD))).alias("payload"),
    )


def parse_payloads(attempts: DataFrame) -> DataFrame:
    """Parse each payload into a ``records`` array for ``explode_records``; null if the payload is malformed."""
    return with_column_no_inline(
        attempts, "records", array_elements(col("payload"), RECORDS_FIELD)
    )


def explode_records(
    parsed_attempts: DataFrame, parse_if: Column | bool = True
) -> DataFrame:
    """Explode ``records`` into ``record_no``, ``record_text`` and ``fields`` (set only for parsed JSON objects)."""
    passthrough_cols = [
        name for name in parsed_attempts.columns if name not in ("payload", "records")
    ]
    exploded = parsed_attempts.select(
        *passthrough_cols, posexplode("records").alias("record_no", "record_text")
    )
    parsed = with_column_no_inline(
        exploded, "fields", when(lit(parse_if), object_fields(col("record_text")))
    )
    return parsed.withColumn("record_text", element_text(col("record_text")))


def cast_records(records: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the fields in ``types`` into a ``record`` struct and list missing or invalid ones in ``misfits``."""
    values = (
        cast_json_value(field_value(col("fields"), name), dtype).alias(name)
        for name, dtype in types.items()
    )
    invalid = array_compact(
        array(*(when(isnull(f"record.{name}"), name) for name in types))
    )
    return (
        with_column_no_inline(records, "record", struct(*values))
        .withColumn("misfits", invalid)
        .drop("fields")
    )


def find_signature_violations(attempts: DataFrame, models: DataFrame) -> DataFrame:
    """Validate each attempt against its target linear model's signature, returning one row per violation."""
    joined = lookup_join(
        attempts, models.select("model_uri", "inputs"), ["model_uri"], "inner"
    )
    # Treat a malformed payload as one null record so that a single pass finds every violation.
    parsed = parse_payloads(joined).withColumns(
        {
            "is_readable": isnotnull("records"),
            "records": coalesce("records", array(lit(None))),
        }
    )

    def build_violation(feature: Column | None, violation: Column | str) -> Column:
        return struct(
            lit(feature).cast("string").alias("feature"),
            lit(violation).alias("violation"),
        )

    def validate_input(input_spec: Column) -> Column:
        value = field_value(col("fields"), input_spec["feature"])
        expected_type = input_spec["data_type"]
        actual_type = json_kind(value)
        string_value = cast_json_value(value, "string")
        is_unseen = (expected_type == "string") & ~array_contains(
            input_spec["categories"], string_value
        )
        violation = (
            when(actual_type == expected_type, when(is_unseen, "unseen_category"))
            .when(actual_type == "missing", "missing")
            .when(
                (actual_type != "integer") | (expected_type != "double"), "wrong_type"
            )
        )
        return build_violation(input_spec["feature"], violation)

    violations = (
        when(~col("is_readable"), array(build_violation(None, "bad_payload")))
        .when(isnull("fields"), array(build_violation(None, "not_an_object")))
        .otherwise(transform("inputs", validate_input))
    )
    record_no = when(col("is_readable"), col("record_no")).alias("record_no")
    return (
        explode_records(parsed)
        .select("attempt_id", record_no, inline(violations))
        .dropna(subset="violation")
    )


def score_records(parsed_attempts: DataFrame, models: DataFrame) -> DataFrame:
    """Score each record with the saved linear model referenced by its attempt's ``model_uri``.

    The models are joined as rows, so this scales to any number of models.
    """

    def add_term(acc: Column, term: Column) -> Column:
        field = field_value(col("fields"), term["feature"])
        category_index = array_index_of(
            term["categories"], cast_json_value(field, "string")
        )
        value = when(term["data_type"] == "string", category_index).otherwise(
            cast_json_value(field, "double")
        )
        return acc + term["weight"] * value

    joined = lookup_join(parsed_attempts.drop("payload"), models, ["model_uri"])
    records = explode_records(joined, parse_if=isnotnull("inputs"))
    log_odds = col("log_odds")
    outcome = (
        when(isnull("inputs"), "no_model")
        .when(log_odds.isNull(), "skipped")
        .otherwise("scored")
    )
    return with_column_no_inline(
        records, "log_odds", aggregate("inputs", col("intercept"), add_term)
    ).select(
        "attempt_id",
        "record_no",
        "request_id",
        outcome.alias("outcome"),
        sigmoid(log_odds).alias("probability"),
        (log_odds > 0).cast("int").alias("prediction"),
    )


def compute_retry_outcomes(
    requests: DataFrame, timeout_seconds: float = CLIENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Compute each request's outcome for a client that retries on HTTP 503 until the timeout."""
    attempts = requests.select(
        "attempt_id", "request_id", "sent_at", "http_status"
    ).distinct()
    start_times = attempts.groupBy("request_id").agg(
        F.min("sent_at").alias("first_sent_at")
    )
    status = col("http_status")
    elapsed = seconds_between(col("first_sent_at"), col("sent_at"))
    outcome = (
        when(status == HTTP_OK, "ok")
        .when(elapsed > timeout_seconds, "timeout")
        .when(~status.eqNullSafe(HTTP_SERVICE_UNAVAILABLE), "failed")
    )
    decision = struct(
        "sent_at",
        "attempt_id",
        outcome.alias("outcome"),
        elapsed.alias("elapsed_seconds"),
    )
    return (
        lookup_join(attempts, start_times, ["request_id"], keys=requests)
        .groupBy("request_id")
        .agg(
            count("*").alias("n_attempts"),
            F.min(when(outcome.isNotNull(), decision)).alias("decision"),
        )
        .select(
            "request_id",
            "n_attempts",
            coalesce("decision.outcome", lit("waiting")).alias("outcome"),
            col("decision.attempt_id").alias("deciding_attempt_id"),
            "decision.elapsed_seconds",
        )
    )


def aggregate_hourly_volume(attempts: DataFrame) -> DataFrame:
    """Count attempts per model URI and UTC hour, in total and by response status."""
    status = col("http_status")
    return attempts.groupBy(
        "model_uri", utc_hour(col("sent_at")).alias("hour_start")
    ).agg(
        count("*").alias("n_attempts"),
        count_if(status == HTTP_OK).alias("n_accepted"),
        count_if(status == HTTP_SERVICE_UNAVAILABLE).alias("n_unavailable"),
        count_if(
            status.isNull() | ~status.isin(HTTP_OK, HTTP_SERVICE_UNAVAILABLE)
        ).alias("n_failed"),
    )
