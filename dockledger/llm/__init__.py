"""Corpus preparation for language model training: filtering, deduplication, mixing and token files.

The operators take a DataFrame with ``doc_id`` and ``text`` and handle edge cases consistently:

* Rows with a null ``doc_id`` are dropped, and null text is treated as an empty string.
* Rows with the same id but different text are distinct documents. Exact duplicates get identical results.
* Other columns are ignored regardless of their names. Filters pass them through unchanged.
* Texts are never truncated, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
