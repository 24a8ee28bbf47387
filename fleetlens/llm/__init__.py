"""Operators that prepare text for language-model training."""

import sys

from pyspark import cloudpickle

# Python workers get this package's functions with the job, so it need not be installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
