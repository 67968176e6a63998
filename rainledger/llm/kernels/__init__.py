"""Python kernels that run inside Spark tasks and process one Arrow batch at a time.

The kernels are pickled by value, so the package does not need to be installed on the executors. To
keep it that way, these modules import only each other and third-party libraries.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
