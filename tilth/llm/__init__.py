"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Both may contain
duplicates and nulls: null text is treated as empty, and rows are identified by id and text together.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
