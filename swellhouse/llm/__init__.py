"""Operators that prepare text and embeddings for training language models.

Text operators read the columns `doc_id` and `text`; vector operators read `vec_id` and `embedding`.
*Words* are delimited by ASCII whitespace. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's functions with each task so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
