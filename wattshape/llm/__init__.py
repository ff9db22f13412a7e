"""Text corpus preparation for language model training: filtering, deduplication, scoring, tokenization and archiving.

The operators take a DataFrame with ``doc_id bigint`` and ``text string``. Unless documented otherwise, each preserves
all input rows and columns and adds its output columns, overwriting any with the same name. Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

from wattshape import session

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(session)
