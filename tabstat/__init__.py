"""Tabular statistics and data mining on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed. These functions
# must not reference anything that holds a DataFrame or a SparkSession.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
