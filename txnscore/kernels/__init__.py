"""NumPy kernels that run inside Spark tasks on bounded Arrow batches.

This is the only Python code that executors run. It imports nothing from the rest of the library and
is pickled by value, so executors need NumPy and Arrow but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
