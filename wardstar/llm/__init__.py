"""Prepare a text corpus for language model training.

The operators take a DataFrame of documents with the columns `doc_id` and `text`, and handle edge
cases consistently:

- Null text is treated as an empty string, and long text is never truncated.
- `doc_id` may be null or duplicated. Each input row is still evaluated on its own text.
- Other columns are ignored or passed through, regardless of name. An input column with the same
  name as an output column is overwritten.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
