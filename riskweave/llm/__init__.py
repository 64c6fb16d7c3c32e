"""Operators that prepare a text corpus for training language models.

Input DataFrames need an integer ``doc_id`` column and a ``text`` column. Other columns are never
read, regardless of name, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
