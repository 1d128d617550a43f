"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. Its NumPy code is pickled by value and shipped with
the tasks, so executors need NumPy, pandas, PyArrow and `tokenizers`, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
