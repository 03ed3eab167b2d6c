"""Text corpus preparation for language model training: filtering, deduplication, tokenization, packing and sharding.

Nothing else in daybook depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so worker code is serialized with each task and executors don't need daybook installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
