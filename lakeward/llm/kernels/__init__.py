"""Executor-side functions that process a single text, pair or shard.

These modules are pickled by value for the executors, so they must not import the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
