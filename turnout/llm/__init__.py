"""Text preprocessing for language model training: filter, deduplicate, mix, shard and encode.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Nothing else in the library
depends on this package.
"""

from pyspark import cloudpickle

import turnout

# Pickle task code by value so that executors need only the dependencies, not this library.
cloudpickle.register_pickle_by_value(turnout)
