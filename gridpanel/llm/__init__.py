"""Operators that prepare a text corpus for training language models.

Documents are rows with a ``doc_id`` and a ``text``. A *word* is a run of characters other than
space, tab, line feed, vertical tab, form feed and carriage return.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
