"""Searoom: ship tracks, close encounters and collisions from AIS position reports, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few helpers used in Python tasks are serialised with the task and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
