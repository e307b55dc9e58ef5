"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise,
operators preserve all input rows and columns and append their output columns, replacing any input
columns of the same name. Other input columns never collide with an operator's internal columns.

Task code is pickled by value, so the package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
