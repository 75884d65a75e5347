"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames plus the function of (spark, tables folder)
that applies it to a whole table. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks are sent whole, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
