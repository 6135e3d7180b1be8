"""Small synthetic versions of the input tables that deliberately cover edge cases.

They contain nulls wherever nulls are allowed, duplicate rows, ties, cycles, and in each table one
hot key with about a third of the rows.
"""

import csv
import io
import json
import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskflow.operators import registry as feed
from riskflow.schemas import DROPPED_TYPES, FEATURE_TYPES, LOAN_TYPES, TABLE_SCHEMAS

START = datetime(2025, 1, 31, 22, tzinfo=UTC)
WORDS = [
    "A",
    "a",
    "A ",
    "",
    "B",
    "café",
    "café",
    "￮",
    "\U0001f600",
    'say "hi", \\n',
    "true",
    "36",
]
MODELS = ["default-risk-lr", "Default-Risk-LR", "crédit lr"]
VERSIONS = ["1", "2", "3", "9", "10", "007", "x"]


def to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def append_table_file(data_dir, table_name, rows):
    """Write the rows as a new Parquet part file in the table's directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir, tables, n_files=2):
    for table_name, rows in tables.items():
        for file_index in range(n_files):
            append_table_file(data_dir, table_name, rows[file_index::n_files])
    return str(data_dir)


class EdgeCaseTableGenerator(random.Random):
    """Seeded test data generator with one method per table."""

    def all(self):
        return {name: getattr(self, name)() for name in TABLE_SCHEMAS}

    def maybe(self, value, null_rate=0.08):
        return None if self.random() < null_rate else value

    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def instant(self, window_hours=200):
        return START + timedelta(hours=self.randrange(window_hours))

    def redelivered(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def value(self, dtype, categories=WORDS[:-1]):
        if dtype == "string":
            return self.maybe(self.skewed(categories), 0.02)
        if dtype == "double" and self.random() < 0.03:
            return self.choice([math.nan, math.inf, -math.inf])
        return self.maybe(
            (
                self.randrange(-40, 400) / 8
                if dtype == "double"
                else self.randrange(-3, 50)
            ),
            0.02,
        )

    def loan(self, member_id):
        values = {
            name: self.value(dtype)
            for name, dtype in (FEATURE_TYPES | DROPPED_TYPES).items()
        }
        return {
            "member_id": member_id,
            **values,
            "loan_status": self.maybe(self.choice([0, 0, 0, 1, 1, 2])),
        }

    def loans(self):
        rows = [self.loan(self.maybe(self.randrange(300))) for _ in range(160)]
        return self.redelivered(rows) + [rows[0]] * 90

    def loan_csv_lines(self):
        rows = []
        for file_name, n_lines in {
            "a.csv": 70,
            "007": 30,
            "": 8,
            "odd/name %41=é.csv": 20,
            "empty": 0,
        }.items():
            lines = [",".join(LOAN_TYPES), *(self.csv_line() for _ in range(n_lines))]
            rows += [
                {"file_name": file_name, "line_no": n, "line_text": line}
                for n, line in enumerate(lines)
            ]
        return [{"line_id": line_id, **row} for line_id, row in enumerate(rows)]

    def csv_line(self):
        values = self.loan(self.maybe(2**31 + self.randrange(200))).values()
        fields = [
            None if isinstance(v, float) and not math.isfinite(v) else v for v in values
        ]
        if self.random() < 0.2:
            fields[self.randrange(8)] = self.choice(
                ["n/a", "1,000", "2.5", "1d", "9" * 10, "9" * 20, "-", "٣"]
            )
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(fields)
        line = buffer.getvalue()
        malformed = [
            "",
            " ",
            line[: len(line) // 2],
            line + ",",
            line + '"',
            f'x"{line}',
            f"#{line}",
        ]
        return self.choice(malformed) if self.random() < 0.2 else line

    def loan_updates(self):
        rows = [
            {
                "update_id": update_id,
                "member_id": self.maybe(self.skewed(range(250, 330))),
                "updated_at": self.instant(4)
                + timedelta(days=self.choice([0, 0, 100, 334])),
                **{
                    name: self.value(dtype, WORDS)
                    for name, dtype in FEATURE_TYPES.items()
                },
            }
            for update_id in range(120)
        ]
        later_ts = START + timedelta(days=100)
        repeated_updates = [
            row | {"update_id": 500 + n, "updated_at": later_ts}
            for n, row in enumerate(rows)
        ]
        return self.redelivered(rows + repeated_updates[:40])

    def bureau_features(self):
        dtypes = {
            "open_acc": "int",
            "inq_last_6mths": "int",
            "tot_cur_bal": "double",
            "file_depth": "string",
        }
        return [
            {"member_id": m, **{c: self.value(dtype) for c, dtype in dtypes.items()}}
            for m in range(0, 400, 2)
        ]

    def batch_features(self):
        dtypes = {"channel": "string", "fee_rate": "double"}
        return [
            {
                "batch_enrolled": b,
                **{c: self.value(dtype) for c, dtype in dtypes.items()},
            }
            for b in WORDS[2:]
        ]

    def experiment_runs(self):
        parents = {
            n: self.maybe(f"r{self.skewed(range(140))}", 0.3) for n in range(120)
        }
        parents |= {
            0: None,
            1: "r1",
            2: "r3",
            3: "r2",
            **{n: f"r{n - 1}" for n in range(101, 120)},
            100: "gone",
        }
        param_names = [
            "n_estimators",
            "max_depth",
            "min_samples_leaf",
            "min_samples_split",
            "max_iter",
            "note",
        ]
        metric_names = [
            "loss",
            "loss",
            "f1_score",
            "F1_score",
            "acc_score",
            "score",
            "f1",
            "Log_loss",
            "log_loss",
        ]
        param_values = [
            "5",
            "5.0",
            "3.9",
            "150",
            "None",
            "-2",
            "5.",
            "1234567890",
            '"\n\\',
            "5\n",
            None,
        ]
        metric_values = [0.25, 0.5, 0.5, 0.75, 2.0, math.nan, math.inf, None]
        return [
            {
                "run_id": f"r{n}",
                "experiment_id": self.skewed(
                    ["7100000000", "e1", "e2", "E2", f"own{n}"]
                ),
                "parent_run_id": parent,
                "run_name": self.value("string"),
                "status": self.choice(
                    ["FINISHED"] * 5 + ["finished", "FAILED", "RUNNING"]
                ),
                "start_time": self.instant(6),
                "end_time": self.maybe(self.instant(6) + timedelta(milliseconds=250)),
                "params": self.maybe(
                    {k: self.choice(param_values) for k in self.sample(param_names, 5)}
                ),
                "metrics": self.maybe(
                    {
                        k: self.choice(metric_values)
                        for k in self.sample(metric_names, self.randrange(8))
                    }
                ),
                "artifacts": self.maybe(
                    self.choices(
                        ["model/a", "model/b", "", "/x", None], k=self.randrange(4)
                    )
                ),
                "artifact_uri": f"store:/r{n}",
                "registered_model_name": self.maybe(self.skewed([*MODELS, "new"]), 0.3),
            }
            for n, parent in parents.items()
        ]

    def holdout_predictions(self):
        scores = [
            0.0,
            1.0,
            0.07,
            0.29,
            0.57,
            0.58,
            math.nextafter(0.58, 0),
            1.5,
            -0.1,
            math.nan,
        ]
        rows = [
            {
                "run_id": self.skewed([f"r{n}" for n in range(110, 135)]),
                "member_id": self.maybe(self.skewed(range(400))),
                "loan_status": self.maybe(self.choice([0, 0, 0, 1, 1, 2])),
                "prediction": self.maybe(self.choice([0, 0, 0, 1, 1, 3])),
                "score": self.maybe(self.choice([self.random(), self.choice(scores)])),
            }
            for _ in range(300)
        ]
        return self.redelivered([*rows, {"run_id": "r5"}])

    def registry_events(self, n_events=500):
        types = (
            [feed.CREATED] * 6
            + [feed.TRANSITIONED] * 14
            + [feed.VERSION_DELETED, feed.VERSION_DESCRIBED] * 2
        )
        rows = [
            {
                "event_id": event_id,
                "event_ts": self.instant(),
                "event_type": self.choice(
                    types * 3 + [feed.MODEL_DELETED, feed.MODEL_DESCRIBED, "OTHER"]
                ),
                "model_name": self.skewed(MODELS),
                "model_version": self.maybe(self.choice(VERSIONS)),
                "to_stage": self.maybe(
                    self.choice(
                        [*feed.STAGES, feed.STAGING, feed.PRODUCTION, "production"]
                    )
                ),
                "archive_existing": self.choice([True, False, False, None]),
                "source_uri": self.maybe(
                    self.choice(
                        [f"runs:/r{self.skewed(range(130))}/model"] * 6 + ["runs:/r1"]
                    )
                ),
                "description": self.value("string"),
            }
            for event_id in range(n_events)
        ]
        return self.redelivered(rows)

    def registry_hooks(self):
        return [
            {
                "hook_id": hook_id,
                "model_name": self.maybe(self.skewed(MODELS)),
                "event_types": self.maybe(
                    self.choices([feed.TRANSITIONED] * 3 + [feed.CREATED, None], k=2)
                ),
                "status": self.choice(
                    ["Active", "ACTIVE", "active", "active ", "DISABLED", None]
                ),
                "job_spec": self.maybe(
                    {"job_id": f"job{hook_id}", "token": "made-up-token"}, 0.3
                ),
                "created_at": self.instant(),
            }
            for hook_id in range(12)
        ]

    def score_requests(self):
        selectors = [
            *VERSIONS,
            *feed.STAGES,
            feed.STAGING,
            feed.PRODUCTION,
            "latest",
            "Staging/x",
        ]
        uris = [
            f"models:/{model}/{selector}"
            for model in [*MODELS, ""]
            for selector in selectors
        ]
        rows = [
            {
                "attempt_id": attempt_id,
                "request_id": self.skewed(range(150)),
                "sent_at": self.instant(self.choice([1, 200]))
                + timedelta(seconds=self.choice([0, 0, 5, 300, 300.5])),
                "model_uri": self.maybe(self.skewed([*uris, "runs:/r1/model", ""])),
                "http_status": self.choice([200, 200, 200, 503, 503, 500, None]),
                "payload": self.payload(),
            }
            for attempt_id in range(400)
        ]
        return self.redelivered(rows)

    def payload(self):
        body = json.dumps(
            {"dataframe_records": [self.element() for _ in range(self.randrange(4))]}
        )
        malformed = [
            None,
            "",
            body[:-3],
            body + "x",
            f"[{body}]",
            body.upper(),
            '{"dataframe_records": {"a": 1}}',
        ]
        return self.choice(malformed) if self.random() < 0.15 else body

    def element(self):
        record = {
            name: self.value(dtype, WORDS) for name, dtype in FEATURE_TYPES.items()
        }
        record = {
            k: str(v) if isinstance(v, float) and not math.isfinite(v) else v
            for k, v in record.items()
        }
        if self.random() < 0.4:
            record[self.choice(list(record))] = self.choice(
                [36, 5.0, 2**31, 1e-7, "7", True, [1], {"a": 1}]
            )
        if self.random() < 0.1:
            record["Grade"] = record.pop("grade")
        record_json = json.dumps(record)
        return self.choice(
            [record, record_json] * 6
            + [None, 5, [record], record_json[:-1], json.dumps(record_json)]
        )

    def linear_models(self):
        def make_input(name):
            dtype = FEATURE_TYPES[name].replace("int", "integer")
            categories = self.sample(WORDS, 11) if dtype == "string" else None
            return {
                "feature": name,
                "data_type": dtype,
                "categories": categories,
                "weight": self.gauss(0, 0.05),
            }

        return [
            {
                "model_uri": f"models:/{MODELS[0]}/{version}",
                "intercept": self.gauss(),
                "inputs": [
                    make_input(name)
                    for name in self.sample(list(FEATURE_TYPES), n_inputs)
                ],
            }
            for version, n_inputs in zip(VERSIONS, [12, 1, 5, 3, 3, 3, 3])
        ]

    def forest_trees(self):
        depths_by_uri = {
            "models:/default-risk-rf/1": [4, 3, 0, 9, 2],
            "models:/default-risk-rf/2": [0],
        }
        trees = [
            (uri, self.tree(depth))
            for uri, depths in depths_by_uri.items()
            for depth in depths
        ]
        return [
            {"tree_id": n, "model_uri": uri, "nodes": nodes}
            for n, (uri, nodes) in enumerate(trees)
        ]

    def tree(self, depth, nodes=None):
        nodes = [] if nodes is None else nodes
        nodes.append(node := {"n0": self.randrange(1, 9), "n1": self.randrange(9)})
        if depth:
            node["feature"] = self.choice(list(FEATURE_TYPES))
            if FEATURE_TYPES[node["feature"]] == "string":
                node["categories"] = self.sample(WORDS[:8], self.randrange(6))
            else:
                node["threshold"] = float(self.randrange(45))
            for child_key, child_depth in {
                "left_node": depth - 1,
                "right_node": self.randrange(depth),
            }.items():
                node[child_key] = len(nodes)
                self.tree(child_depth, nodes)
            for count_key in ("n0", "n1"):
                node[count_key] = (
                    nodes[node["left_node"]][count_key]
                    + nodes[node["right_node"]][count_key]
                )
        return nodes
