"""Statistical models.

Person-level models are trained with MLlib. For the others, Spark aggregates the patient rows into
summaries bounded in size by the calendar or the vocabulary, and NumPy fits each summary inside a task.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
