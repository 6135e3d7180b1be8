"""Tests for strict parsing of CSV lines and JSON payloads. All malformed input here is synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import isnull

from riskflow.operators import requests
from riskflow.operators.csv_lines import infer_types, validate_lines
from riskflow.plans.ingestion import rows_to_json_records
from riskflow.plans.loans_sql import FEATURE_LIST
from riskflow.plans.serving import loan_request_payloads
from riskflow.schemas import FEATURE_TYPES, TABLE_SCHEMAS
from riskflow.sources.csv_files import (
    CsvHeaderError,
    drop_headers,
    write_csv_files,
    read_header,
    read_lines,
)
from riskflow.sources.tables import create_local_df
from riskflow.stores.loading import load_lines
from tests.support import assert_same_rows, fetch_sql_rows

LONG_TEXT = 'a ""long"", line ' * 20_000


def test_each_line_is_parsed_or_rejected_with_first_error(spark):
    expected_by_line = {
        '1,2.5," a ""b"", \\n"': (1, 2.5, ' a "b", \\n'),
        '"-7","",': (-7, None, None),
        f'0,3,"{LONG_TEXT}"': (0, 3.0, LONG_TEXT.replace('""', '"')),
        '1,2,"\0"': (1, 2.0, "\0"),
        "": ("blank", None),
        '1,2,a"b': ("bad_quoting", None),
        '1,2,"open': ("bad_quoting", None),
        "1,2": ("field_count", None),
        "n/a,2,a,b": ("field_count", None),
        "2147483648,x,a": ("bad_number", "count"),
        "1.0,2,a": ("bad_number", "count"),
        '1,"1,000",a': ("bad_number", "rate"),
    }
    lines = create_local_df(
        spark,
        [(line, line) for line in expected_by_line],
        "id string, line_text string",
    )
    validated = validate_lines(
        lines, {"count": "int", "rate": "double", "note": "string"}
    ).collect()
    assert {
        r.id: (r.reason, r.column_name) if r.reason else tuple(r.record)
        for r in validated
    } == expected_by_line


def test_infers_narrowest_type_that_fits_all_values(spark):
    rows = [
        ("1", "1", "1", "1", None),
        ("-2147483648", "2147483648", "0.5", "n/a", None),
    ]
    df = create_local_df(
        spark,
        rows,
        "small string, large string, fraction string, text string, empty string",
    )
    assert list(infer_types(df).values()) == [
        "int",
        "bigint",
        "double",
        "string",
        "string",
    ]


def test_split_csv_files_round_trip_all_lines_except_header(spark, tmp_path):
    texts = ["id,note", "1,a", "", "id,note", "2,é", "3,c"]
    file_names = ["a/b %.csv", "", "007"]
    rows = [
        (name, line_no, text)
        for name in file_names
        for line_no, text in enumerate(texts)
    ] + [("007", 0, "id,note")]
    csv_dir = str(tmp_path / "files")
    write_csv_files(
        create_local_df(spark, rows, "file_name string, line_no int, line_text string"),
        csv_dir,
        2,
    )
    lines = drop_headers(read_lines(spark, csv_dir, read_header(spark, csv_dir)))
    assert_same_rows(
        lines.collect(), [(name, text) for name, line_no, text in rows if line_no]
    )


def test_file_with_swapped_columns_is_rejected_before_loading(
    spark, workspace, tmp_path
):
    (csv_dir := tmp_path / "files").mkdir()
    (csv_dir / "sound.csv").write_text("dti,int_rate\n1.5,12.0\n")
    (csv_dir / "swapped.csv").write_text("int_rate,dti\n12.0,1.5\ndti,int_rate\n")
    column_types = {"dti": "double", "int_rate": "double"}
    table = workspace.table("rates")
    with pytest.raises(CsvHeaderError, match="swapped.csv"):
        load_lines(
            read_lines(spark, str(csv_dir), list(column_types)),
            column_types,
            table,
            workspace.quarantine("rates"),
        )
    assert not table.exists()


def test_overflowing_number_is_numeric_in_object_and_string_encoded_records(spark):
    record = '{"dti": 1e999, "term": 1e999}'
    payload = f'{{"dataframe_records": [{record}, {json.dumps(record)}]}}'
    attempts = create_local_df(
        spark,
        [(1, "m", payload)],
        "attempt_id bigint, model_uri string, payload string",
    )
    inputs = [
        {"feature": "dti", "data_type": "double"},
        {"feature": "term", "data_type": "string", "categories": []},
    ]
    models = create_local_df(
        spark, [("m", 0.0, inputs)], TABLE_SCHEMAS["linear_models"]
    )
    expected = [(1, record_no, "term", "wrong_type") for record_no in (0, 1)]
    assert_same_rows(
        requests.find_signature_violations(attempts, models).collect(), expected
    )


def test_exported_files_match_returned_records(spark, odd_dir, workspace):
    rows = rows_to_json_records(spark, odd_dir, workspace.root).collect()
    lines = [
        line
        for path in Path(workspace.root).rglob("part-*.json")
        for line in path.read_bytes().splitlines()
    ]
    exported_records = [
        line.decode().partition('"record":')[2].removesuffix("}") for line in lines
    ]
    assert sorted(exported_records) == sorted(row.json_record for row in rows)
    assert not any("member_id" in record for record in exported_records)


def test_signature_requires_valid_json_with_matching_types(spark):
    invalid_fields_by_record = {
        '{"count": 1, "rate": 2, "extra": []}': [],
        '"{\\"rate\\": 1e2, \\"count\\": -1}"': [],
        '{"count": 1, "rate": 2, "extra": {"twice": 1, "twice": "\\""}}': [],
        '{"count": 1.0, "rate": "2"}': ["count", "rate"],
        '{"count": 2147483648, "rate": 1e999}': ["count", "rate"],
        '{"Count": 1, "rate": 0.5}': ["count"],
        '{"count": true, "rate": null}': ["count", "rate"],
        "[1]": ["count", "rate"],
    }
    valid = f'{{"dataframe_records": [{", ".join(invalid_fields_by_record)}]}}'
    malformed = [
        valid[:-1],
        f"{valid} {{}}",
        f"{valid},null]",
        valid.replace('"', "'"),
        "{}",
        None,
    ]
    malformed += [
        f'{valid}],"x":[1',
        f'{valid},{{"end":"forged"}}]',
        f"[{valid}]",
        '{"dataframe_records": "[]"}',
        "",
    ]
    parsed = requests.parse_payloads(
        create_local_df(
            spark, [(text,) for text in (valid, *malformed)], "payload string"
        )
    )
    assert parsed.filter(isnull("records")).count() == len(malformed)
    typed = requests.cast_records(
        requests.explode_records(parsed), {"count": "int", "rate": "double"}
    )
    assert [row.misfits for row in typed.orderBy("record_no").collect()] == list(
        invalid_fields_by_record.values()
    )


def test_request_payloads_contain_each_loan_once_in_full_batches(spark, odd_dir):
    request_rows = (
        loan_request_payloads(spark, odd_dir, records_per_request=7)
        .orderBy("request_id")
        .collect()
    )
    assert {request.n_records for request in request_rows[:-1]} == {
        7
    } and 1 <= request_rows[-1].n_records <= 7

    def parse_feature_values(text):
        record = {
            name: float(v) if FEATURE_TYPES[name] == "double" else v
            for name, v in json.loads(text).items()
        }
        return [record.get(name) for name in FEATURE_TYPES]

    parsed_rows = [
        (member_id, *parse_feature_values(text))
        for request in request_rows
        for member_id, text in zip(
            json.loads(request.member_ids),
            json.loads(request.payload)["dataframe_records"],
        )
    ]
    assert_same_rows(
        parsed_rows,
        fetch_sql_rows(odd_dir, f"SELECT member_id, {FEATURE_LIST} FROM loans"),
    )
