"""Corpus preparation for language model training: filtering, deduplication, mixing and token files.

Operators take document DataFrames with ``doc_id`` and ``text`` columns. They select only the columns they need, so
extra input columns never collide with internal ones. ``queries`` applies each operator to a directory of tables.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
