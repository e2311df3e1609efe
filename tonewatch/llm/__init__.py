"""Operators that prepare a corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Other columns pass through unchanged,
unless an operator adds a column of the same name, which overwrites the input column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
