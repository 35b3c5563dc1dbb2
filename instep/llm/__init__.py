"""Training data preparation for language models: filtering, deduplication, mixing and packing.

Spark handles partitioning, joins and aggregation. Within a task, NumPy and Arrow process one
bounded batch of texts or vectors at a time. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
