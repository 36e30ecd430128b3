"""Preparing text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Executor code travels with its job, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
