"""Operators that turn a raw text corpus into training data for language models.

They share these conventions:

- Documents are rows with `doc_id` and `text`. Null text is treated as empty.
- Every input row gets a result, including duplicates and rows with a null id. When documents are
  compared with each other, rows with the same id and text are the same document, and null ids
  sort last.
- Extra columns do not affect an operator. A column with the same name as an output is overwritten.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
