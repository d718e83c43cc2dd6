"""Spark jobs for a sports price feed, from vendor topics to analytics tables."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package's functions by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
