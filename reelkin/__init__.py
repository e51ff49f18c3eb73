"""Movie similarity, clustering and recommendation jobs on PySpark."""

import sys

from pyspark import cloudpickle

# Serialise the NumPy routines with their tasks so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
