"""Load, validate and analyse dollar exchange rates and macroeconomic indicators on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialize the NumPy kernels by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
