"""Models trained on every row of a DataFrame in distributed passes.

Each pass sends the current model to the tasks and aggregates partial sums whose size depends on the model, not on the
data. Unlike Spark ML estimators, many models can share a pass: all k-means initializations, all cross-validation
folds or all per-group autoencoders. At large scale, the number of passes dominates the training cost.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
