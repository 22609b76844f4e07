"""Millrace turns message streams into tables with Spark.

``sources`` read topics and files, ``functions`` build column expressions, ``operators`` transform
DataFrames, ``streaming`` writes and resumes them, and ``plans`` combines all four into jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
