"""Operators that prepare text corpora for training language models."""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions that run on executors carry this package's code along, so executors need no copy of it.
register_pickle_by_value(sys.modules[__name__])
