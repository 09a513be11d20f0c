"""Corpus preparation for language model training. Nothing else in quaymark depends on it.

This package is pickled by value, so its executor-side helpers are shipped with each task. Executors
need the third-party libraries installed, but not quaymark itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
