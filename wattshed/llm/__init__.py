"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column; some operators also read ``source`` and
``lang``. Extra columns may have any name. :mod:`wattshed.llm.queries` runs each operator on a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value to ship its code with each task, so executors need only numpy and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
