"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a DataFrame-to-DataFrame function with its
own parameters; ``jobs`` applies them to the tables of a folder.  Functions
that run inside Python workers travel with the tasks (pickled by value), so
executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
