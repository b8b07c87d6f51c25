"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to a folder
of exported tables. Functions that run in Python workers are sent by value, so
the executors need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
