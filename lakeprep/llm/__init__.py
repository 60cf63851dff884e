"""Operators that turn raw documents into training data for language models.

Each takes a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, an operator preserves
all input rows and columns, and a result column replaces an input column of the same name.
Rows with the same ``doc_id`` and ``text`` are treated as one document and get the same result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
