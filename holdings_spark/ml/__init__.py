"""Clustering and neighbor search on DataFrames of points, with one double column per coordinate.

Spark partitions and shuffles the points; NumPy does the computation within each partition.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
