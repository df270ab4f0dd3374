"""Operators that prepare a text corpus for training language models.

All operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and follow these rules:

- Null text is treated as an empty string. Text is never truncated.
- ``doc_id`` may be null or duplicated. Null ids sort last.
- Each input row produces one output row, so duplicates are preserved. Empty input produces empty output.
- Extra columns never affect an operator, regardless of their names. Filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
