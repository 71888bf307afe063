"""Operators that prepare text corpora and embeddings for training language models.

Nothing else in the library depends on this package. Its task functions are pickled by value, so executors only
need the third-party dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
