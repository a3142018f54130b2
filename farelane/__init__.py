"""Spark jobs for road networks, bus ridership studies, shot-mix studies and training data."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so that this package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
