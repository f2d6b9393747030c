"""Text corpus preparation for LLM training: extraction, filtering, deduplication and mixing.

Each operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns and adds its
output columns. Unless its docstring says otherwise:

* each input row produces one output row, so duplicates are kept and empty input gives empty output;
* null text is treated as an empty string, and input text is never truncated;
* other columns, including nulls, pass through unless overwritten by an output of the same name.

Nothing else in holdfast depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need holdfast installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
