"""Broadsheet: news analytics on Apache Spark, from fetched pages to topics, trends, search and recommendations."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
