"""Preparation of text corpora for training language models, as Spark jobs.

Every operator takes DataFrames and returns a DataFrame; the ``*_job`` function
beside it applies it to the tables of a folder.  Functions that run in tasks are
sent to the executors with the task, so these need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
