"""Operators that prepare a text corpus for training language models.

Page extraction produces text. The other operators take documents (``doc_id``, ``text``) and share these conventions:

* Null text is treated as empty, and long text is never truncated.
* A null ``doc_id`` is a valid id. When selecting the smallest id, nulls sort last.
* Row-wise operators return one result per input row. Operators that compare rows treat rows with the same id
  and text as one document, and rows with the same id but different text as distinct documents.
* Other columns are never read, so their names can't collide with an operator's internal columns. Functions that
  filter a corpus pass them through unchanged.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
