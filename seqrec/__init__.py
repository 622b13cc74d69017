"""Data processing for sequential recommendation on Spark: sequences, samples, retrieval and metrics."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so that the package doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
