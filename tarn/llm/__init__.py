"""Operators that prepare text, web pages, conversations and embeddings as training data for language models.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- An operator that adds columns returns every input row, including duplicates, with its other columns unchanged. An
  input column with the same name as an added column is overwritten; no other name collisions can occur.
- Empty input produces an empty result with the usual schema.
- An operator that takes a `Scratch` stores the data backing its result there, so close it only after the result
  has been consumed. Other intermediate tables are deleted before the operator returns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
