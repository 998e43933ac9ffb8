"""Operators that prepare text, web pages, conversations and embeddings for model training.

Nothing else in the library depends on this package. Its NumPy and Arrow code is pickled by value
and shipped with each task, so executors need those libraries, ``xxhash`` and ``zstandard``, but
not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
