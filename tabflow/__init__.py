"""Turn published statistical cross-tabs into fact tables, summaries and flow graphs on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task-side helpers by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
