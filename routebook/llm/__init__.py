"""Operators that prepare a text corpus for training language models.

Spark handles partitioning, shuffling and aggregation; numpy and Arrow do the computation within
each task. This package is pickled by value and shipped with each task, so executors need its
third-party dependencies installed but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
