"""Preparation of text corpora for language-model training: filtering, deduplication, search, mixing and packing.

A corpus is a DataFrame with the columns ``doc_id`` and ``text``; some operators also read ``source`` or ``lang``.
Other columns never affect the result. If an operator passes them through, any column with the same name as an output
column is overwritten.
"""

import sys

from pyspark import cloudpickle

from tillcast import functions

# Pickle by value so that executors do not need this package installed. Models shipped to executors also have
# methods that build column expressions, so the functions package is pickled by value too.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(functions)
