"""Corpus preparation for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

* Null text is treated as empty, and text is never truncated.
* Every row is processed and gets its own result, including duplicates and rows with a null ``doc_id``.
* An empty input produces an empty result with the usual schema.
* Other columns are not read, so their names cannot collide. Functions that filter or sample documents
  pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
