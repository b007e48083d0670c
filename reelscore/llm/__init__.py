"""Text corpus preprocessing for language model training.

Operators take DataFrames with a ``text`` column and, where documents must be identified, an integer
``doc_id`` column. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
