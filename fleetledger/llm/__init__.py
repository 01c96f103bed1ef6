"""Text preparation for LLM training: cleaning, deduplication, filtering and packing."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
