"""Preparing text for language-model training: cleaning, de-duplication, mixing, packing, sharding and search."""

import sys

from pyspark import cloudpickle

# This package's functions travel with each job, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
