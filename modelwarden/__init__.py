"""Train, monitor and replace fraud models on Spark tables and streams."""

import sys

from pyspark import cloudpickle

from modelwarden.settings import Settings
from modelwarden.sources.tables import Source

__all__ = ["Settings", "Source"]

# Pickle task functions and their helpers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
