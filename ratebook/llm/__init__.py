"""Operators that prepare text for training language models: filter, deduplicate, redact and mix.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Operators that add
columns overwrite input columns with the same names and pass all others through.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
