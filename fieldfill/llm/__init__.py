"""Operators that prepare text for training language models.

Each module holds one operator as a function of DataFrames, and a job of
``(spark, data_dir)`` that applies it to the stored tables. Functions that run on
executors are sent there by value, so the package need not be installed on them.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
