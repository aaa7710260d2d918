"""Operators that turn a raw text corpus into training data for language models.

Each operator reads only its required columns and ignores any others. Unless documented otherwise,
it returns one row per input row.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only NumPy, PyArrow and xxhash, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
