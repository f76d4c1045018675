"""Text preprocessing for language model training: filtering, deduplication, scoring, tokenization and sharding.

Operators take documents with a bigint ``doc_id`` and a ``text`` column. They select only the columns they need, so
extra columns may have any name. Empty input produces empty output. Intermediate tables are written to
``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only its dependencies, such as numpy, installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
