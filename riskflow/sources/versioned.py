"""Versioned Parquet tables with time travel: every write creates a numbered version that stays readable.

Spark writes the data to a new directory, then a small commit file makes it visible. As a result, an
interrupted write creates no version, a table can be overwritten from itself, and files are never
modified or deleted. A table supports one writing application at a time and any number of readers.
"""

from __future__ import annotations

import bisect
import threading
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, timestamp_micros

from riskflow.sources.documents import exists, read_document, write_document
from riskflow.sources.tables import create_local_df

_HISTORY_SCHEMA = (
    "version int, mode string, committed_micros bigint, row_count bigint, schema string,"
    " tags map<string, string>"
)
_COMMIT_LOCK = threading.Lock()


class VersionNotFoundError(LookupError):
    """Raised when the requested version does not exist or the table has no commits."""


class WriteStep(NamedTuple):
    """Idempotency key for a write, such as a micro-batch. A table applies each step only once."""

    writer: str
    number: int


@dataclass(frozen=True)
class Commit:
    """Version metadata, including data directories, their row counts and each writer's last applied step."""

    version: int
    mode: str
    committed_micros: int
    row_count: int
    schema: str
    parts: dict[str, int]
    steps: dict[str, int]
    tags: dict[str, str]


class VersionedTable:
    """A versioned table stored in the directory ``path``.

    An optional ``fold`` merge function (latest row per key, sums per key) turns appends into merge-on-read
    upserts: each append merges only its own rows, and reads merge them with earlier data. The function
    must preserve the columns and return the same result regardless of how its input is batched.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._fold = fold or (lambda df: df)

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if the table has no commits."""
        upper_bound = 1
        while exists(self.spark, self._commit_path(upper_bound - 1)):
            upper_bound *= 2
        n_versions = bisect.bisect_left(
            range(upper_bound - 1),
            True,
            lo=upper_bound // 2,
            key=lambda v: not exists(self.spark, self._commit_path(v)),
        )
        return self.commit(n_versions - 1) if n_versions else None

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return exists(self.spark, self._commit_path(0))

    def commit(self, version: int | None = None) -> Commit:
        """Return the commit metadata for ``version``, defaulting to the latest."""
        if version is None:
            if latest := self.latest():
                return latest
            raise VersionNotFoundError(f"{self.path} holds no table")
        try:
            return Commit(**read_document(self.spark, self._commit_path(version)))
        except FileNotFoundError:
            raise VersionNotFoundError(
                f"{self.path} has no version {version}"
            ) from None

    def has_applied(self, step: WriteStep | None) -> bool:
        """Return whether ``step``, or a later step from the same writer, has been committed."""
        latest = self.latest() if step else None
        return (
            bool(latest)
            and step.writer in latest.steps
            and latest.steps[step.writer] >= step.number
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the snapshot at ``version``, defaulting to the latest. Later writes do not affect the result."""
        commit = self.commit(version)
        return self._read_parts(list(commit.parts), commit.schema)

    def history(self) -> DataFrame:
        """Return one row per version with its write mode, commit time, stored row count, schema and tags."""
        if self.exists():
            commits_df = self.spark.read.schema(_HISTORY_SCHEMA).json(
                f"{self.path}/commits"
            )
        else:
            commits_df = create_local_df(self.spark, [], _HISTORY_SCHEMA)
        committed_at = timestamp_micros("committed_micros").alias("committed_at")
        return commits_df.select(
            "version", "mode", committed_at, "row_count", "schema", "tags"
        )

    def create(self, df: DataFrame, *, tags: Mapping[str, str] | None = None) -> Commit:
        """Write version 0; fail if the table exists."""
        if self.exists():
            raise FileExistsError(f"{self.path} already holds a table")
        return self.overwrite(df, tags=tags)

    def overwrite(
        self,
        df: DataFrame,
        *,
        step: WriteStep | None = None,
        tags: Mapping[str, str] | None = None,
        keep_columns: bool = False,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> Commit:
        """Overwrite the table's data and schema with ``df``, creating the table if needed.

        With ``keep_columns``, existing columns missing from ``df`` are retained and filled with nulls.
        ``audit`` validates the written rows before the commit and can abort it by raising an exception.
        """
        if self.has_applied(step):
            return self.commit()
        if keep_columns and self.exists():
            df = create_local_df(self.spark, [], self.commit().schema).unionByName(
                df, True
            )
        schema = df.schema.toNullable().toDDL()
        part = self._write_part(self._fold(df))
        if audit:
            audit(self._read_parts(list(part), schema))
        return self._publish("overwrite", schema, part, step, tags)

    def append(
        self,
        df: DataFrame,
        *,
        step: WriteStep | None = None,
        tags: Mapping[str, str] | None = None,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> Commit:
        """Append ``df``, which must match the table's schema, creating the table if needed."""
        if self.has_applied(step):
            return self.commit()
        schema = df.schema.toNullable().toDDL()
        if (latest := self.latest()) and latest.schema != schema:
            raise ValueError(
                f"cannot append ({schema}) to {self.path} ({latest.schema})"
            )
        part = self._write_part(self._fold(df))
        if audit:
            audit(self._read_parts(list(part), schema))
        return self._publish("append", schema, part, step, tags)

    def written_by(self, commit: Commit) -> DataFrame:
        """Read only the rows written by ``commit``."""
        return self._read_parts(list(commit.parts)[-1:], commit.schema)

    def compact(self) -> Commit:
        """Compact the data directories into one, as a new version. Not safe to run with concurrent writes."""
        return self.overwrite(self.read(), tags=self.commit().tags)

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}.json"

    def _read_parts(self, part_names: list[str], schema: str) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.path}/data/{name}" for name in part_names)
        )
        return self._fold(df) if len(part_names) > 1 else df

    def _write_part(self, df: DataFrame) -> dict[str, int]:
        part_name = uuid.uuid4().hex
        observation = Observation()
        df.observe(observation, count("*").alias("n_rows")).write.parquet(
            f"{self.path}/data/{part_name}"
        )
        return {part_name: observation.get["n_rows"]}

    def _publish(
        self,
        mode: str,
        schema: str,
        part: dict[str, int],
        step: WriteStep | None,
        tags: Mapping[str, str] | None,
    ) -> Commit:
        with _COMMIT_LOCK:
            previous = self.latest() or Commit(-1, "", 0, 0, schema, {}, {}, {})
            parts = previous.parts | part if mode == "append" else part
            commit = Commit(
                version=previous.version + 1,
                mode=mode if previous.version >= 0 else "create",
                committed_micros=max(
                    time.time_ns() // 1_000, previous.committed_micros
                ),
                row_count=sum(parts.values()),
                schema=schema,
                parts=parts,
                steps=previous.steps | (dict([step]) if step else {}),
                tags=dict(tags or {}),
            )
            write_document(
                self.spark, self._commit_path(commit.version), asdict(commit)
            )
        return commit
