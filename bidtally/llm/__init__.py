"""Operators that prepare LLM training data from raw text. Nothing else in the library imports them."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only numpy, pandas, pyarrow, regex and xxhash, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
