"""Operators that turn raw text, page and vector tables into training data.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables of a corpus folder. Functions that run on executors are
sent whole, so the library need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
