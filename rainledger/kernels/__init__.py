"""Python kernels that run inside Spark tasks, one Arrow batch at a time.

Kernels are pickled by value, so rainledger does not need to be installed on the executors. They
must therefore not import any rainledger module outside this subpackage.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
