"""Careloom: customer-support data jobs on Apache Spark.

``functions`` holds column expressions, ``operators`` DataFrame transformations, ``sources`` readers and
writers, ``streaming`` the streaming jobs, and ``plans`` the runnable jobs built from all four.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
