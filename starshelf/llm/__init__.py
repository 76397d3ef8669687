"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Rows that share a `doc_id` are
treated as duplicates of one document. Nothing else in Starshelf depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
