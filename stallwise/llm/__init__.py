"""Prepare a text corpus for language model training: search, archiving, deduplication, filtering and mixing.

Each operator takes a DataFrame and returns it with result columns added. A result column replaces any input column
of the same name; all other columns pass through. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
