"""Bot detection for click streams, in batch and streaming PySpark."""

import sys

from pyspark import cloudpickle

from clickguard.functions.grids import HourGrid, SlidingGrid
from clickguard.functions.rules import Rules

__all__ = ["HourGrid", "Rules", "SlidingGrid"]

# Pickle the few functions that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
