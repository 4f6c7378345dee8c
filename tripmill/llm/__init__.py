"""Operators that turn a corpus of documents into training data for language models.

All operators take DataFrames with either `doc_id` and `text` or `vec_id` and `embedding` columns. Unless
documented otherwise, they preserve other input columns, and added columns overwrite existing ones with the
same name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
