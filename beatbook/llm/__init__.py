"""Text corpus preparation for language model training: filter, deduplicate, scrub, mix, encode.

Each operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and documents any
other inputs in its docstring. :mod:`beatbook.llm.jobs` applies the operators to stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
