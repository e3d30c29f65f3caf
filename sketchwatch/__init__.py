"""sketchwatch: streaming anomaly detection on Spark by low-rank matrix sketching.

A model learns the low-rank subspace of normal numeric vectors, scores each new
vector by its distance from that subspace, flags outliers by a score threshold or
by a fixed share of each batch, and keeps learning from the rows it accepts.

Row-level work runs in Spark (DataFrame expressions and Arrow-batched NumPy
kernels inside tasks); only aggregates whose size does not depend on the row
count (Gram matrices, sketches, bases) reach the Spark driver.
"""

from pyspark import cloudpickle as _cloudpickle

# Task code of this package is shipped to executors by value, so a cluster does
# not need the package installed on its workers.
_cloudpickle.register_pickle_by_value(__import__(__name__))

__version__ = "0.1.0"
