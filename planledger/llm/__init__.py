"""Operators that prepare text corpora for training language models.

This package depends on the library's shared helpers; nothing else in the library depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the third-party libraries, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
