"""Jobs that process client requests to the scoring gateway."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, size, substring, to_json, when

from riskflow.functions.model_uris import extract_model_name, extract_model_selector
from riskflow.functions.times import utc_month
from riskflow.models.signature import Signature
from riskflow.operators import requests
from riskflow.operators.drift import measure_drift
from riskflow.operators.registry import (
    PRODUCTION,
    STAGING,
    resolve_uris,
    join_version_as_of,
)
from riskflow.operators.skew import repartition_if_small
from riskflow.plans.loans import read_cleaned_loans
from riskflow.schemas import FEATURES, KEY, LABEL, NUMERIC_FEATURES, TEXT_FEATURES
from riskflow.session import materialize
from riskflow.sources.documents import write_document
from riskflow.sources.tables import read_table, stream_table, table_path
from riskflow.stores.workspace import Workspace
from riskflow.streaming.monitoring import summed_volume, track_volume
from riskflow.streaming.scoring import score_request_stream

RECORDS_PER_REQUEST = 100


def loan_request_payloads(
    spark: SparkSession, data_dir: str, records_per_request: int = RECORDS_PER_REQUEST
) -> DataFrame:
    """Batch the features of all loans into JSON request payloads for the scoring gateway."""
    payloads = requests.build_payloads(
        read_cleaned_loans(spark, data_dir), KEY, FEATURES, records_per_request
    )
    member_ids = to_json("keys").alias("member_ids")
    return payloads.select(
        "request_id", size("keys").alias("n_records"), member_ids, "payload"
    )


def signature_align(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cast request records to the model signature's types and column order, and quarantine invalid records."""
    workspace = Workspace(spark, work_dir)
    signature = Signature.infer(
        spark.read.parquet(table_path(data_dir, "loans")), FEATURES, [LABEL]
    )
    write_document(
        spark, f"{workspace.new_export('signature')}/signature.json", asdict(signature)
    )

    parsed = requests.parse_payloads(
        _read_accepted_attempts(spark, data_dir).select("attempt_id", "payload")
    )
    typed = requests.cast_records(requests.explode_records(parsed), signature.inputs)
    is_valid = size("misfits") == 0
    records = materialize(
        typed.withColumn("record_text", when(~is_valid, col("record_text")))
    )
    workspace.quarantine("request_records").overwrite(
        records.filter(~is_valid).drop("record")
    )
    return records.filter(is_valid).select("attempt_id", "record_no", "record.*")


def signature_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate request records against the requested model's signature and report every violation."""
    models = read_table(spark, data_dir, "linear_models")
    return requests.find_signature_violations(
        _read_accepted_attempts(spark, data_dir), models
    )


def stream_score_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score streaming request records with the saved linear model specified in each request."""
    workspace = Workspace(spark, work_dir)
    predictions = workspace.table("answers")
    quarantine = workspace.quarantine("answers")
    stream = stream_table(spark, data_dir, "score_requests")
    models = read_table(spark, data_dir, "linear_models")
    score_request_stream(
        stream, models, predictions, quarantine, workspace.checkpoint("answers")
    ).awaitTermination()
    return predictions.read()


def resolve_model_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested model URI (by version number, stage or ``latest``) to its saved model."""
    uris = (
        _read_requests(spark, data_dir)
        .filter(isnotnull("model_uri"))
        .select("model_uri")
        .distinct()
    )
    return resolve_uris(uris, read_table(spark, data_dir, "registry_events"))


def request_served_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the model version for each accepted Production or Staging attempt as of the time it was sent."""
    uri = col("model_uri")
    attempts = (
        requests.filter_accepted(_read_requests(spark, data_dir))
        .select(
            "attempt_id",
            "sent_at",
            extract_model_name(uri).alias("model_name"),
            extract_model_selector(uri).alias("stage"),
        )
        .filter((col("model_name") != "") & col("stage").isin(PRODUCTION, STAGING))
        .distinct()
    )
    events = read_table(spark, data_dir, "registry_events")
    return join_version_as_of(attempts, events, "sent_at", PRODUCTION, STAGING)


def request_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each request's outcome for a client that retries on HTTP 503 and times out after 300 seconds."""
    return requests.compute_retry_outcomes(_read_requests(spark, data_dir))


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift in scoring requests, using the loans as the baseline."""
    month = substring(utc_month(col("sent_at")).cast("string"), 1, 7).alias(
        "request_month"
    )
    parsed = requests.parse_payloads(
        _read_accepted_attempts(spark, data_dir).select(month, "payload")
    )
    types = dict.fromkeys(NUMERIC_FEATURES, "double") | dict.fromkeys(
        TEXT_FEATURES, "string"
    )
    records = requests.cast_records(
        requests.explode_records(parsed).filter(isnotnull("fields")), types
    )
    observed = records.select("request_month", "record.*")
    return measure_drift(
        observed,
        read_cleaned_loans(spark, data_dir),
        "request_month",
        NUMERIC_FEATURES,
        TEXT_FEATURES,
    )


def stream_request_volume(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count deduplicated attempts in the request stream by model URI, hour and response status."""
    workspace = Workspace(spark, work_dir)
    attempts = workspace.table("counted_attempts")
    volume = workspace.table("request_volume", summed_volume)
    stream = stream_table(spark, data_dir, "score_requests")
    track_volume(
        stream, attempts, volume, workspace.checkpoint("request_volume")
    ).awaitTermination()
    return volume.read()


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def _read_accepted_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        requests.deduplicate_attempts(
            requests.filter_accepted(_read_requests(spark, data_dir))
        )
    )
