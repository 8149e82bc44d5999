"""Prepare a text corpus for language-model training: filter, deduplicate, tokenize and pack.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Other
columns are ignored and may have any name. ``queries`` runs each operator on a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
