"""Operators that turn a text corpus into training data. See README.md in this folder.

Nothing else in the library imports this package. Its functions are pickled by value and shipped to
the executors with each task, so the library only needs to be installed where the job is submitted.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
