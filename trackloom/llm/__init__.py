"""Text preparation for language model training: cleaning, deduplication, mixing and packing.

Nothing else in the library imports this package. Its functions are pickled by value and shipped
with the tasks that use them, so executors need only NumPy, PyArrow, ``tokenizers`` and ``xxhash``.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
