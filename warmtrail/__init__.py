"""Score clients from their browsing histories with Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
