"""Operators that turn a raw text corpus into training data for language models.

All operators take a DataFrame with an integer ``doc_id`` and a ``text``, and follow these rules:

- An operator reads only the columns it names, so extra columns cannot cause name collisions.
- Rows with a null ``doc_id`` cannot be referenced and are excluded from results and statistics.
- Rows that share a ``doc_id`` are treated as duplicates of one document.
- Null text is treated as empty, and text is never truncated.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
