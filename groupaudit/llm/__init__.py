"""Operators and queries for preparing language-model training data.

Everything here works on tables of documents or web pages: duplicates, quality,
licences, URL filters, tokens, packing, sharding and archives. Each module
holds one operator; ``queries`` applies them to whole tables.

Functions of this package also run in Spark's Python workers. They travel by
value, so executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
