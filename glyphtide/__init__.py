"""Continual learning on a stream of digit images, built on Spark.

Messages are ingested into a Parquet table, monitored, queried with SQL, and used to keep a
small classifier up to date in a model registry. See the README for an overview.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that executor-side functions are serialized with their tasks.
# Executors need numpy, pandas and pyarrow, but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
