"""The jobs on Structured Streaming."""

import sys

from pyspark import cloudpickle

# The state machines travel with the job, so executors need only Spark's own
# Python libraries and not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
