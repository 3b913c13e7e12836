"""Text corpus preprocessing for language model training: identify, deduplicate, clean, tokenize and shard.

The operators take a DataFrame with ``doc_id`` and ``text`` and handle edge cases consistently:

- Every input row produces an output row, and empty input produces empty output.
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Rows with the same id and text get the same result.
- A row with a null id is never compared with other rows.
- Other columns are passed through unchanged, unless a result column of the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
