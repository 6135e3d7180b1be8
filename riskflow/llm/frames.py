"""DataFrame helpers for reading corpus tables, materializing intermediate results and passing through input columns."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, struct

from riskflow.limits import MAX_BROADCAST_KEYS
from riskflow.operators.skew import lookup_join, repartition_if_small
from riskflow.session import new_shared_path, limit_arrow_batch_size, write_through
from riskflow.sources.tables import table_path

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NARROW_ROWS_PER_TASK = 1_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with all its columns, repartitioning it if it is small and has fewer files than there are cores."""
    limit_arrow_batch_size(spark)
    df = spark.read.parquet(table_path(data_dir, table_name))
    return (
        repartition_if_small(df)
        if len(df.inputFiles()) < spark.sparkContext.defaultParallelism
        else df
    )


def keep(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, where it survives executor loss until the application ends."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return write_through(df)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``keep`` that writes to a temporary directory, which is deleted on exit."""
    limit_arrow_batch_size(spark)
    scratch_dir = new_shared_path(spark, "scratch")
    table_ids = itertools.count()

    def materialize(df: DataFrame) -> DataFrame:
        output_path = f"{scratch_dir}/{next(table_ids)}"
        with _shuffle_cleanup_enabled(spark):
            df.write.parquet(output_path)
        return spark.read.schema(df.schema).parquet(output_path)

    try:
        yield materialize
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` with the materialized, fixed-width ``keys``.

    Broadcasts the keys if their count is within the limit. Otherwise shuffles the rows, splitting hot keys across tasks.
    """
    if keys.count() <= MAX_BROADCAST_KEYS.of(keys.sparkSession):
        return df.join(broadcast(keys), keys.columns, "left_semi")
    return lookup_join(df, keys, keys.columns, "left_semi")


def coalesce_for_row_count(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce partitions to avoid creating many small files when writing about ``n_rows`` narrow rows."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(parallelism, math.ceil(n_rows / _NARROW_ROWS_PER_TASK)))


def nest_columns(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all columns of ``df`` in a ``row`` struct and add ``extra_cols`` alongside it, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def unnest_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Reverse ``nest_columns`` and keep ``result_cols``, which replace any nested columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(columns | {name.lower(): col(name) for name in result_cols}).values()
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files without waiting for GC, since they are never reread once a table is materialized."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
