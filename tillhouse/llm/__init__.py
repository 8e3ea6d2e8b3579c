"""Operators that turn a raw text corpus into training data for language models.

Document operators read the ``doc_id`` and ``text`` columns. Operators that filter or rewrite a
corpus return each input row in a ``document`` struct alongside their own columns, which avoids
column name collisions. Each task holds a bounded slice of the corpus in memory, or a single
document if that is larger.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
