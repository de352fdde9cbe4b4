"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Python workers receive this package's code with each function that needs it,
# so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
