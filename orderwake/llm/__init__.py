"""Text preprocessing for language-model training: filtering, deduplication, formatting and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package's helpers by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
