"""Random forests stored as Spark tables, so a deep forest does not have to fit on a single machine.

MLlib keeps every node of a forest in one JVM and runs a cluster-wide pass whether a node has two rows
or a billion. Here, as in PLANET (Panda et al., 2009), Spark aggregations split the top levels of
every tree and all large nodes; the rows of each remaining small node are shuffled to a task that grows
its subtree. The result is the same wherever a node is computed.
"""

from riskflow.models.forest.growth import ForestGrower
from riskflow.models.forest.model import (
    Forest,
    feature_importances,
    saved_forest,
    score_saved_forests,
)
from riskflow.models.forest.splitting import ForestSettings

__all__ = [
    "Forest",
    "ForestGrower",
    "ForestSettings",
    "feature_importances",
    "saved_forest",
    "score_saved_forests",
]
