"""The input tables, their declared column types, and the roles of the loan columns."""

from __future__ import annotations

from collections.abc import Mapping

KEY = "member_id"
LABEL = "loan_status"
SEED = 42

FEATURE_TYPES = {
    "loan_amnt": "int",
    "int_rate": "double",
    "annual_inc": "double",
    "dti": "double",
    "delinq_2yrs": "int",
    "revol_bal": "int",
    "revol_util": "double",
    "term": "string",
    "grade": "string",
    "home_ownership": "string",
    "purpose": "string",
    "addr_state": "string",
}

# The columns of the credit-risk file that cleaning removes, in file order.
DROPPED_TYPES = {
    "funded_amnt_inv": "double",
    "batch_enrolled": "string",
    "pymnt_plan": "string",
    "loan_desc": "string",
    "title": "string",
    "zip_code": "string",
    "mths_since_last_delinq": "int",
    "mths_since_last_record": "int",
    "mths_since_last_major_derog": "int",
    "emp_title": "string",
    "verification_status_joint": "string",
}

LOAN_TYPES = {KEY: "bigint", **FEATURE_TYPES, **DROPPED_TYPES, LABEL: "int"}

FEATURES = tuple(FEATURE_TYPES)
NUMERIC_FEATURES = tuple(
    name for name, kind in FEATURE_TYPES.items() if kind != "string"
)
TEXT_FEATURES = tuple(name for name, kind in FEATURE_TYPES.items() if kind == "string")
DROPPED_COLUMNS = tuple(DROPPED_TYPES)


def quote_identifier(name: str) -> str:
    """A column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(types: Mapping[str, str]) -> str:
    """The schema string for columns given as name and type."""
    return ", ".join(f"{quote_identifier(name)} {kind}" for name, kind in types.items())


TREE_NODES_TYPE = (
    "array<struct<feature: string, threshold: double, categories: array<string>,"
    " left_node: int, right_node: int, n0: bigint, n1: bigint>>"
)

TABLE_SCHEMAS = {
    "loans": to_ddl(LOAN_TYPES),
    "loan_csv_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "loan_updates": f"update_id bigint, member_id bigint, updated_at timestamp, {to_ddl(FEATURE_TYPES)}",
    "bureau_features": (
        "member_id bigint, open_acc int, total_acc int, inq_last_6mths int, tot_cur_bal double,"
        " file_depth string"
    ),
    "batch_features": "batch_enrolled string, channel string, servicer string, fee_rate double",
    "experiment_runs": (
        "run_id string, experiment_id string, parent_run_id string, run_name string, status string,"
        " start_time timestamp, end_time timestamp, params map<string, string>, metrics map<string, double>,"
        " artifacts array<string>, artifact_uri string, registered_model_name string"
    ),
    "holdout_predictions": "run_id string, member_id bigint, loan_status int, prediction int, score double",
    "registry_events": (
        "event_id bigint, event_ts timestamp, event_type string, model_name string, model_version string,"
        " to_stage string, archive_existing boolean, source_uri string, description string"
    ),
    "registry_hooks": (
        "hook_id bigint, model_name string, event_types array<string>, description string, status string,"
        " job_spec struct<job_id: string, instance: string, token: string>, created_at timestamp"
    ),
    "score_requests": (
        "attempt_id bigint, request_id bigint, sent_at timestamp, model_uri string, http_status int,"
        " payload string"
    ),
    "linear_models": (
        "model_uri string, intercept double,"
        " inputs array<struct<feature: string, data_type: string, categories: array<string>, weight: double>>"
    ),
    "forest_trees": f"tree_id bigint, model_uri string, nodes {TREE_NODES_TYPE}",
}
