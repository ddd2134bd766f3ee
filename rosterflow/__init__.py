"""Contact directory synchronization and feed analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few executor-side helpers by value so that this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
