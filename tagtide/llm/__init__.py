"""Text corpus preparation for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, each returns all input rows with its output columns added and follows these rules:

* Null text is treated as empty. Texts are never truncated, regardless of length.
* Each row is a separate document, even if its ID is null or duplicated. Documents are ordered by
  ID, nulls last, with ties broken by the MD5 hash of the text.
* Output columns overwrite input columns with the same name; all other columns pass through.
* Empty input produces empty output.

Executor-side code is pickled by value with each task, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
