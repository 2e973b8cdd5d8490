"""Operators that prepare text corpora for language-model training.

Each module holds one operator; ``queries`` applies them to the tables of a corpus folder.
Functions that run inside Python workers are shipped by value, so executors need PySpark,
pyarrow and numpy but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
