"""Operations that turn crawled text into language-model training data.

Each module holds one operator with a general interface; ``queries`` applies
them to the stored tables.  Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Tasks receive this package's functions by value, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
