"""DataFrame transforms used to build the jobs. They expect normalised codes.

Where an operator takes `scope`, those columns are extra grouping keys that separate reports within one DataFrame.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
