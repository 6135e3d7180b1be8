"""Named, versioned feature tables whose primary key is enforced on every write."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from riskflow.operators.changes import upsert_by_key
from riskflow.operators.keys import PrimaryKeyError, require_primary_key
from riskflow.operators.lookups import (
    FeatureLookup,
    KeyedTable,
    as_column_list,
    build_training_set,
    look_up_features,
)
from riskflow.operators.ordered import newest_per_key
from riskflow.operators.profiling import describe_columns
from riskflow.sources.documents import list_dir
from riskflow.sources.tables import create_local_df
from riskflow.sources.versioned import WriteStep, VersionedTable


@dataclass(frozen=True)
class FeatureTable:
    """Feature table metadata. ``recency`` lists the ordering columns used to select the latest row per key."""

    name: str
    primary_keys: list[str]
    description: str
    recency: list[str]
    data_sources: list[str]
    schema: str
    version: int


class FeatureStore:
    """Manages feature tables under ``root``. Metadata is stored in each commit to stay consistent with the data."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def has_table(self, name: str) -> bool:
        """Return whether a table with this name exists."""
        return self._storage(name).exists()

    def table_names(self) -> list[str]:
        """Return all table names in sorted order."""
        return [
            name for name in list_dir(self.spark, self.root) if self.has_table(name)
        ]

    def get_table(self, name: str) -> FeatureTable:
        """Return the table's current metadata."""
        commit = self._storage(name).commit()
        metadata = {key: json.loads(value) for key, value in commit.tags.items()}
        return FeatureTable(
            name=name, schema=commit.schema, version=commit.version, **metadata
        )

    def create_table(
        self,
        name: str,
        primary_keys: str | Sequence[str],
        *,
        df: DataFrame | None = None,
        schema: StructType | str | None = None,
        description: str = "",
        recency: Sequence[str] = (),
        data_sources: Sequence[str] = (),
    ) -> FeatureTable:
        """Create a table from ``df``, or an empty table from ``schema``; fail if it already exists."""
        if (df is None) == (schema is None):
            raise ValueError("give either the rows or the schema of the new table")
        if self.has_table(name):
            raise FileExistsError(f"the feature table {name} already exists")
        table = FeatureTable(
            name, as_column_list(primary_keys), description, list(recency), [], "", -1
        )
        self._replace(
            table,
            create_local_df(self.spark, [], schema) if df is None else df,
            data_sources,
        )
        return self.get_table(name)

    def overwrite(
        self,
        name: str,
        df: DataFrame,
        *,
        data_sources: Sequence[str] = (),
        step: WriteStep | None = None,
    ) -> None:
        """Overwrite the table's data and schema. Primary key and recency columns cannot be dropped."""
        self._replace(self.get_table(name), df, data_sources, step)

    def publish(
        self,
        name: str,
        primary_keys: str | Sequence[str],
        df: DataFrame,
        *,
        description: str = "",
        data_sources: Sequence[str] = (),
    ) -> None:
        """Create the table from ``df``, or overwrite it if it exists with the same primary key."""
        if not self.has_table(name):
            self.create_table(
                name,
                primary_keys,
                df=df,
                description=description,
                data_sources=data_sources,
            )
        elif self.get_table(name).primary_keys == as_column_list(primary_keys):
            self.overwrite(name, df, data_sources=data_sources)
        else:
            raise PrimaryKeyError(
                f"the feature table {name} already exists with another primary key"
            )

    def merge(
        self, name: str, updates: DataFrame, *, data_sources: Sequence[str] = ()
    ) -> None:
        """Upsert one row per key, rewriting the table. Columns missing from ``updates`` keep their values."""
        table = self.get_table(name)
        _require_key_columns(table, updates)
        merged_df = upsert_by_key(self.read_table(name), updates, table.primary_keys)
        self._replace(table, merged_df, [*table.data_sources, *data_sources])

    def upsert(
        self, name: str, updates: DataFrame, *, step: WriteStep | None = None
    ) -> None:
        """Upsert full rows; reads return the latest per key. Write cost depends only on the size of ``updates``."""
        table = self.get_table(name)
        if not table.recency:
            raise ValueError(
                f"{name} has no recency columns by which to tell the newer row; use merge"
            )
        self._folded(table).append(
            updates,
            step=step,
            tags=_tags(table, table.data_sources),
            audit=partial(require_primary_key, keys=table.primary_keys),
        )

    def read_table(self, name: str, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        return self._folded(self.get_table(name)).read(version)

    def catalog(self) -> DataFrame:
        """Return one row per table and column with its position, type, primary key flag, sources and counts."""
        return reduce(DataFrame.unionByName, map(self._describe, self.table_names()))

    def look_up(self, spine: DataFrame, lookups: Sequence[FeatureLookup]) -> DataFrame:
        """Join the features specified by ``lookups`` onto every row of ``spine``."""
        return look_up_features(spine, lookups, self._keyed(lookups))

    def training_set(
        self,
        spine: DataFrame,
        lookups: Sequence[FeatureLookup],
        label: str,
        exclude_columns: str | Sequence[str] = (),
    ) -> DataFrame:
        """Join features as in ``look_up``, drop ``exclude_columns`` and place the label column last."""
        return build_training_set(
            spine, lookups, self._keyed(lookups), label, exclude_columns
        )

    def _replace(
        self,
        table: FeatureTable,
        df: DataFrame,
        data_sources: Sequence[str],
        step: WriteStep | None = None,
    ) -> None:
        _require_key_columns(table, df)
        self._storage(table.name).overwrite(
            df,
            step=step,
            tags=_tags(table, data_sources),
            audit=partial(require_primary_key, keys=table.primary_keys),
        )

    def _storage(self, name: str) -> VersionedTable:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
            raise ValueError(f"{name!r} cannot be the name of a feature table")
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def _folded(self, table: FeatureTable) -> VersionedTable:
        deduplicate = partial(
            newest_per_key, keys=table.primary_keys, recency=table.recency
        )
        return VersionedTable(
            self.spark,
            self._storage(table.name).path,
            deduplicate if table.recency else None,
        )

    def _keyed(self, lookups: Sequence[FeatureLookup]) -> dict[str, KeyedTable]:
        table_names = {lookup.table_name for lookup in lookups}
        return {
            name: KeyedTable(self.read_table(name), self.get_table(name).primary_keys)
            for name in table_names
        }

    def _describe(self, name: str) -> DataFrame:
        table = self.get_table(name)
        return describe_columns(self.read_table(name)).select(
            lit(name).alias("table_name"),
            "column_name",
            "column_position",
            "data_type",
            col("column_name").isin(table.primary_keys).alias("is_primary_key"),
            lit(table.description).alias("description"),
            lit(", ".join(table.data_sources)).alias("data_source"),
            col("n_rows").alias("row_count"),
            col("n_null").alias("null_count"),
        )


def _require_key_columns(table: FeatureTable, df: DataFrame) -> None:
    if missing := [
        name for name in (*table.primary_keys, *table.recency) if name not in df.columns
    ]:
        raise PrimaryKeyError(
            f"a write to {table.name} needs the columns {', '.join(missing)}"
        )


def _tags(table: FeatureTable, data_sources: Sequence[str]) -> dict[str, str]:
    metadata = {
        "primary_keys": table.primary_keys,
        "description": table.description,
        "recency": table.recency,
        "data_sources": list(dict.fromkeys(data_sources)),
    }
    return {key: json.dumps(value) for key, value in metadata.items()}
