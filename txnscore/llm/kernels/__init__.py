"""The NumPy and Arrow routines that run inside tasks, each on a batch or tile of bounded size.

They are pickled by value, so executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
