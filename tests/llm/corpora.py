"""Synthetic corpora and single-machine reference implementations of the operators."""

import itertools
import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from riskflow.sources.tables import create_local_df

DOCS_SCHEMA = "doc_id long, text string"

# Input column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = "row node doc place digest keys bands cuts edit identity component size number order position".split()


class TextGenerator(random.Random):
    """Random text generator with a vocabulary large enough that unrelated texts share no shingles."""

    def words(self, count):
        return [f"w{self.randrange(50_000)}" for _ in range(count)]

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, text, n_edits):
        words = text.split(" ")
        for position in self.sample(range(len(words)), n_edits):
            words[position] = f"x{self.randrange(10**9)}"
        return " ".join(words)


def make_edge_case_docs():
    """Build rows with null, empty, blank, short, Unicode and long texts, plus duplicate rows and duplicate/null IDs."""
    gen = TextGenerator(7)
    dup_text = gen.text(60)
    texts = [
        None,
        "",
        " \n\t ",
        "one",
        "Two WORDS",
        "two words",
        "É\u00a0é \U0001f600\0 \x1c x\x0by",
    ]
    texts.append(gen.text(30_000))
    dup_rows = [
        (908, dup_text),
        (908, dup_text),
        (909, gen.text(70)),
        (909, gen.text(70)),
    ]
    return [
        *enumerate(texts, start=900),
        *dup_rows,
        (None, dup_text),
        (None, gen.text(55)),
        (-(2**63), "lowest id"),
    ]


def create_docs_df(spark, rows):
    """Create a multi-partition documents DataFrame with extra columns to test for name collisions."""
    extras = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES} | {
        "tags": create_map(lit("a"), lit(1))
    }
    return create_local_df(spark, rows, DOCS_SCHEMA).repartition(3).withColumns(extras)


def write_corpus(output_dir, schema_dir, **tables):
    """Write Parquet tables using the schemas of the matching tables in ``schema_dir``; return the output path."""
    for name, rows in tables.items():
        schema = pq.read_schema(Path(schema_dir, f"{name}.parquet"))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_parquet_rows(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{name}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def fetch_corpus_sql_rows(data_dir, name, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()


def split_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def shingles_of(text, size=5):
    words = split_words(text)
    return [
        " ".join(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    ]


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


def find_connected_components(items, has_edge):
    """Label each item with the lowest index in its connected component, by comparing all pairs."""
    labels = list(range(len(items)))
    for i, j in itertools.combinations(range(len(items)), 2):
        if labels[i] != labels[j] and has_edge(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def min_ids_by_component(ids, labels):
    """Return the minimum non-null ID in each row's component."""
    min_ids = {}
    for row_id, label in sorted(
        (pair for pair in zip(ids, labels) if pair[0] is not None), reverse=True
    ):
        min_ids[label] = row_id
    return [min_ids.get(label) for label in labels]
