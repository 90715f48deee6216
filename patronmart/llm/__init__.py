"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with `doc_id` (long) and `text` columns. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- a null `doc_id` is passed through unchanged, and duplicate rows each get the same result;
- reports contain only `doc_id` and their own columns, to avoid collisions with input columns;
- filters and rewrites return exactly the input columns, regardless of their names;
- empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
