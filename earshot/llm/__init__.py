"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text``. Nothing else in Earshot depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's kernels with each task, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
