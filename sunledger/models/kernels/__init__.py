"""NumPy arithmetic that tasks apply to Arrow batches.

The kernels travel inside the task, so executors need NumPy but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
