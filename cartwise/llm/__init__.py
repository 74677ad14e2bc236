"""Operators that prepare text and embedding corpora for language-model training.

Each module holds one operator as functions from DataFrames to a DataFrame;
``jobs`` applies them to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so that the package
# need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
