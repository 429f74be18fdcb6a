"""Operators that prepare a text corpus for training language models.

Each takes DataFrames and returns a DataFrame. Document tables have at least the columns ``doc_id``
and ``text``. ``jobs`` applies the operators to stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
