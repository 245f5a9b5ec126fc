"""Operators that prepare documents, web pages and conversations for training language models.

Nothing else in the library depends on this package. :mod:`feedmill.llm.plans` runs each operator on a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
