"""Operators that prepare text corpora for language-model training.

Functions of this package run inside Spark's Python workers. They travel with
their tasks, so the workers do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
