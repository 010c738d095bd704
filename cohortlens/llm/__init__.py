"""Text corpus preprocessing for language model training.

Each operator has its own module, and takes and returns DataFrames. ``jobs`` applies the operators
to a folder of tables. Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy and Arrow helpers by value with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
