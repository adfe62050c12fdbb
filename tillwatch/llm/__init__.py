"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. ``jobs`` applies each operator to a table directory.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
