"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame with ``doc_id`` and ``text``; some also read ``lang`` or ``source``. Unless
documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Every row counts as a document, including duplicate rows and rows with a null or non-unique ``doc_id``.
- A null ``lang`` or ``source`` is treated as a regular value.
- Empty input produces empty output with the usual schema.
- Extra columns never affect the result, regardless of their names. Reporting operators drop
  them; operators that return documents pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
