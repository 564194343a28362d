"""Batch recommendations for a video service: prepare, split, train, score and serve on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value with their tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
