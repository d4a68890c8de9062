"""A Spark warehouse for a brokerage's API usage logs, daily market bars and account snapshots."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
