"""PySpark ingestion, counting, trending, assembly and reach jobs for event streams."""

import sys

from pyspark import cloudpickle

# Pickle the few Python functions that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
