"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface, and a ``run_*`` job
that applies it to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
