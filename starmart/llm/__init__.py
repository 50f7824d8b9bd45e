"""Preparing text corpora for language-model training.

Functions that run inside Python workers are sent to them by value, so a
cluster needs no copy of this library on its executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
