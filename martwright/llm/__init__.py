"""Operators that turn crawled pages and documents into training data for language models.

Spark partitions, shuffles and aggregates; NumPy and Arrow process bounded batches inside tasks.
Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor only reruns
its active tasks. Task code is pickled by value, so executors need its third-party dependencies
installed, but not this package.
"""

from pyspark import cloudpickle

import martwright

cloudpickle.register_pickle_by_value(martwright)
