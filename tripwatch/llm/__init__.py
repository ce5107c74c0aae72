"""Prepare a text corpus for training language models: extract, filter, deduplicate, mix, encode.

Operators take a DataFrame with an integer ``doc_id`` and a ``text``. They treat odd input alike:

* A null text is an empty text. Every text is processed whole, however long it is.
* A null ``doc_id`` is carried through, and counts as larger than any other id.
* Repeated rows, and rows that share an id, each get their own row in the result.
* An empty table gives an empty result with the usual columns.
* Other columns never affect a result. Where an operator adds columns to its input, they replace
  input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the Python kernels by value, so executors need their dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
