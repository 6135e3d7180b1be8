"""Size thresholds at which operators switch strategy. They are configured per session and never affect results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    """A numeric session setting with its default."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in ``spark``, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Below this row count, processing a group in one task is faster than adding stages to split it.
MIN_HOT_GROUP_ROWS = Limit("spark.riskflow.minHotGroupRows", 250_000)

# Above this many training rows, a tree node's split is computed across the cluster instead of in one task.
MAX_BRANCH_ROWS = Limit("spark.riskflow.maxBranchRows", 250_000)

# Maximum number of tree nodes (26 bytes each) per broadcast.
MAX_BROADCAST_NODES = Limit("spark.riskflow.maxBroadcastNodes", 2_000_000)

# Maximum number of keys or codes per broadcast.
MAX_BROADCAST_KEYS = Limit("spark.riskflow.maxBroadcastKeys", 1_000_000)
