"""Operators that prepare text corpora for training language models.

Functions of this package that run in Python workers are shipped by value, so
executors need the third-party libraries but not this package on their path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
