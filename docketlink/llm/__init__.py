"""Operators that prepare web text for training language models."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need only its dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
