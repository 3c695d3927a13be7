"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators read only their documented
columns, so other columns may have any name. When an operator adds columns to its input, existing
columns with the same names are replaced.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
