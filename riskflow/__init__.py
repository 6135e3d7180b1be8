"""Credit-risk modelling on Spark, from raw CSV files to tracked, registered and served models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's few Python helpers by value, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
