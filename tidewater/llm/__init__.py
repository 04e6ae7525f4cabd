"""Preparation of language-model training data: scanning, deduplication, quality, mixing and packing."""

import sys

from pyspark import cloudpickle

# Functions sent to executors travel with the job, so executors need only
# Spark's own Python libraries and not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
