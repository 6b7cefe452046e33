"""Operators that prepare a text corpus for training language models.

Operators take DataFrames and read only their documented columns, so extra columns never collide with
internal ones. Texts are never truncated, and empty input produces an empty result.
``queries`` applies each operator to the tables in a directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
