"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenization and search.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
