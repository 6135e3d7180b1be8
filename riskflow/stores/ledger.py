"""Deduplicate incoming rows against the target table.

Feeds may redeliver a row weeks later, so a watermark cannot bound streaming deduplication
state. The target table already contains every processed key, so it is used instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from riskflow.limits import MAX_BROADCAST_KEYS
from riskflow.sources.versioned import VersionedTable


def filter_new_rows(
    table: VersionedTable, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose keys, assumed non-null, are not already in the table.

    Only the key columns are read, limited to the min/max range of the first key in ``df``. When IDs
    increase with arrival time, Parquet statistics can skip almost the entire table. Unless ``df`` exceeds
    the broadcast limit, a broadcast semi join on its keys then filters the scan to avoid shuffling history.
    """
    if not table.exists():
        return df
    min_key, max_key, n_rows = df.agg(
        F.min(keys[0]), F.max(keys[0]), count("*")
    ).first()
    existing_keys_df = (
        table.read().filter(col(keys[0]).between(min_key, max_key)).select(*keys)
    )
    if n_rows <= MAX_BROADCAST_KEYS.of(df.sparkSession):
        existing_keys_df = existing_keys_df.join(
            broadcast(df.select(*keys)), list(keys), "left_semi"
        )
    return df.join(existing_keys_df, list(keys), "left_anti").select(*df.columns)
