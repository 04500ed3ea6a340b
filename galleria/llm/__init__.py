"""Operators that prepare text corpora for language-model training.

Each operator takes and returns DataFrames. ``queries`` applies them to a directory of tables.
Nothing else in galleria depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need galleria installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
