"""Operators that prepare text for training language models: filtering, deduplication, tokenization, packing, search.

Spark handles partitioning and shuffling; NumPy and Arrow process bounded-size batches within each task. The code
is pickled by value, so executors need the third-party dependencies but not this package.

Unless documented otherwise, an operator preserves all input rows and columns and appends its output columns,
overwriting any with the same name. Null text is treated as empty, text is never truncated,
and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
