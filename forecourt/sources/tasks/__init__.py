"""Executor-side code for reading archives, which Spark cannot download or unzip natively.

These modules are pickled by value with each task, so the package need not be installed on the
executors. They may import each other, but must not import anything else from the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
