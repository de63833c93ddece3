"""Prepare a text corpus for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``. Unless
documented otherwise, they all follow these rules:

- Each input row produces one output row, with all columns preserved. Result columns overwrite input
  columns of the same name; no other column name is reserved.
- A document is identified by its (id, text) pair. Duplicate pairs get the same result, and
  rows that share only the id are different documents.
- A null id is a valid id and sorts first. A null text is treated as empty.
- Texts are never truncated.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
