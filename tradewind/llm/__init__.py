"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function from DataFrame to DataFrame; the
``queries`` module applies them to the tables of a folder. Code of this
subpackage that runs in Python workers is shipped to them by value, so the
executors need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
