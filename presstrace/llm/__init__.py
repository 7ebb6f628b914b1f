"""Operators that prepare text corpora for training language models.

Each module contains one operator or one shared component. :mod:`presstrace.llm.queries` applies the
operators to a folder of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need NumPy and Arrow but do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
