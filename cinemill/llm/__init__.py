"""Operators that prepare text, page and vector collections for language-model training."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, which therefore need no copy
# of it; the package's dependencies (numpy, pandas, pyarrow) must be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
