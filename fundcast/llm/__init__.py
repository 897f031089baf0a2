"""Operators that turn a text corpus into training data for language models.

All operators follow the same conventions. A corpus has an integer ``doc_id`` column and a ``text``
column. Null text is treated as empty, long text is never truncated, and empty input produces empty
output. Operators that return the input rows pass extra columns through regardless of name, except
that a result column replaces an input column of the same name. Intermediate results are
materialized to shared storage, so losing an executor only recomputes its part of the current step.
"""

import sys

from pyspark import cloudpickle

# Serialize the few functions that tasks run by value, so executors need not install the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
