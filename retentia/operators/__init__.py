"""Operators from DataFrames to DataFrames.

Their functions travel to the executors with the tasks that use them, so the
executors need NumPy and PyArrow but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
