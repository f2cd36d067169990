"""barmart: a star-schema warehouse of daily stock prices, built with PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so the few functions that run in Python workers ship with the job.
# Executors need numpy and pyarrow, but do not need barmart installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
